"""Merkle manifests against a plain recursive version, on small tables made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from crashgrid.llm import jobs, manifest


def digest(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root, and for every leaf its siblings in order."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            run = place // fanout * fanout
            paths[i] += [level[j] for j in range(run, min(run + fanout, len(level))) if j != place]
            at[i] = place // fanout
        level = [digest(*level[i:i + fanout]) for i in range(0, len(level), fanout)]
    return level[0], paths


@pytest.mark.parametrize("fanout,block", [(2, 4), (3, 9), (2, 1024)])
def test_equals_plain_trees(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    # Groups of 1, 2, 17, 37 and 64 rows, with null keys, equal keys and repeated rows.
    sizes = {None: 17, "": 1, "a": 37, "b": 64, "é": 2}
    rows = [(None if i == 0 else i // 2, g, digest(str(i // 3), g or "-")) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, kind string, own string").withColumns({c: F.lit(1) for c in ("tree", "row", "root", "path")})
    built = manifest.build_manifest(table.repartition(5), "id", "kind", "own", fanout, name="proof")
    found = built.withColumns({"all": manifest.siblings(F.col("proof.path")), "folded": manifest.fold(F.col("own"), F.col("proof.path"))}).collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    subtrees = {g: plain_tree([r[2] for r in sorted((r for r in rows if r[1] == g), key=order)], fanout) for g in sizes}
    root, above = plain_tree([subtrees[g][0] for g in sizes], fanout)
    expected = []
    for (g, (subroot, paths)), last in zip(subtrees.items(), above):
        expected += [(*r, subroot, root, "".join(path + last)) for r, path in zip(sorted((r for r in rows if r[1] == g), key=order), paths)]
    assert sorted(map(str, expected)) == sorted(str((r.id, r.kind, r.own, r.proof.subroot, r.proof.root, r["all"])) for r in found)
    assert all(r.folded == root for r in found)


def test_altered_rows_are_found(spark, tmp_path):
    rows = [(i, None if i % 5 == 0 else f"text {i}", ["en", None, "de"][i % 3], None, None if i % 4 == 0 else i) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    import zlib
    for r in jobs.document_manifest(spark, str(tmp_path)).collect():
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0 or r.doc_id % 4 == 0)
        doc = rows[r.doc_id]
        values = [doc[0], doc[3], doc[2], doc[4], doc[1]]
        assert r.leaf == digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, kind string, own string")
    assert manifest.build_manifest(empty, "id", "kind", "own").count() == 0
