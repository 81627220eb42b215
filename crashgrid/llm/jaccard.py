"""Near duplicates by Jaccard similarity of word shingles: an exact join of all documents.

Two sets that are similar enough share a token among the first few of each,
whatever order the tokens are put in.  This filter is applied under several
global orders, one after the other: documents stay together only if they also
share a prefix token under the next order.  What is left in one group is then
compared exactly.

The first order puts rare tokens in front.  To count tokens without a row for
each, tasks pack the tokens of many documents into one array per range of
hashes.  A token that stands in several documents of a task is sent once, so a
passage found everywhere never fills a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructType
from xxhash import xxh64_intdigest

from crashgrid.llm.rows import column
from crashgrid.llm.simhash import spanning
from crashgrid.operators.components import connected_components
from crashgrid.session import materialize

TOKEN_BYTES = 6  # of a shingle's hash
SLICE_TOKENS = 1_000_000  # tokens of the documents that are packed together
RANGE_BYTES = 16_000_000  # texts whose tokens are counted together
REMEMBERED_WORDS = 300_000
MOST_SEEN = 255  # documents of a token that are told apart when tokens are put in order
TILE_DOCS, TILE_TOKENS = 256, 1_000_000
VOCABULARY = 8_192  # tokens compared at once
# Odd factors, each of which puts the tokens in another order.
ORDERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]

PACKED = ("place long, slice long, tokens binary, refs binary, shared binary, seen binary, sizes array<long>")


def pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def unpack(data: bytes | None) -> np.ndarray:
    parts = np.frombuffer(data or b"", np.uint8).reshape(-1, TOKEN_BYTES)
    return np.pad(parts, ((0, 0), (0, 8 - TOKEN_BYTES))).view("<u8").ravel()


def pack_refs(refs: np.ndarray) -> bytes:
    """Numbers of documents in a slice, high and low bytes apart, as sorted ones then compress well."""
    return refs.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()


def unpack_refs(data: bytes | None) -> np.ndarray:
    return np.frombuffer(data or b"", np.uint8).reshape(2, -1).T.copy().view("<u2").ravel()


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words; a shorter text is one shingle.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + known[i:len(words) - width + 1 + i]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ mixed >> np.uint64(31))


def least_shared(size, percent: int):
    """Fewest tokens that a set of ``size`` shares with any set that is similar enough."""
    return -(-size * percent // 100)


def _packing(shingle: int, ranges: int, carried: pa.DataType):
    """Pack documents: one row with those of a slice, and one for each range of hashes with their tokens."""
    names = [c.split()[0] for c in PACKED.split(", ")]

    def slice_rows(number: int, docs: list[pa.StructArray], sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(sets) >> np.uint64(64 - 8 * TOKEN_BYTES)
        refs = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        distinct, at, seen = np.unique(tokens, return_inverse=True, return_counts=True)
        several = seen[at] > 1
        rows = [(-1 - number, number, pack(tokens[several]), pack_refs(refs[several]), None, None, list(map(len, sets)))]
        # Tokens that one document has, and those that several have, cut at the ends of the ranges.
        one, its = tokens[~several], refs[~several]
        place = (one.astype(np.float64) * (ranges / 2.0 ** (8 * TOKEN_BYTES))).astype(np.int64)
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], np.arange(ranges + 1))
        shared, times = distinct[seen > 1], seen[seen > 1].astype("<u4")
        shared_ends = np.searchsorted((shared.astype(np.float64) * (ranges / 2.0 ** (8 * TOKEN_BYTES))).astype(np.int64), np.arange(ranges + 1))
        for r in np.flatnonzero((np.diff(ends) > 0) | (np.diff(shared_ends) > 0)).tolist():
            mine, common = order[ends[r]:ends[r + 1]], slice(shared_ends[r], shared_ends[r + 1])
            rows.append((r, number, pack(one[mine]), pack_refs(its[mine]), pack(shared[common]), times[common].tobytes(), None))
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.list_(pa.int64())]
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(sets)] * len(rows), pa.int32()), pa.concat_arrays(docs))
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows), types)), lists], [*names, "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, docs, sets, held = WordHashes(), [], [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, text in enumerate(batch.column(0)):
                if len(hashes) > REMEMBERED_WORDS:
                    hashes.clear()
                sets.append(shingle_set(text.as_py(), shingle, hashes))
                docs.append(batch.column(1).slice(i, 1))
                held += len(sets[-1]) + SLICE_TOKENS // 10_000 + 1  # so that documents are numbered in two bytes
                if held > SLICE_TOKENS:
                    yield slice_rows(number, docs, sets)
                    number, docs, sets, held = number + 1, [], [], 0
        if sets:
            yield slice_rows(number, docs, sets)

    return run


def _count_range(table: pa.Table) -> pa.Table:
    """Send back to each slice the tokens of this range that more than one document has, with their number of documents up to ``MOST_SEEN``."""
    if table["place"][0].as_py() < 0:
        return table.drop_columns("place")
    parts = table.select(["slice", "tokens", "refs", "shared", "seen"]).to_pylist()
    tokens, shared = [unpack(p["tokens"]) for p in parts], [unpack(p["shared"]) for p in parts]
    seen = [np.frombuffer(p["seen"], "<u4") for p in parts]
    distinct, at = np.unique(np.concatenate([*tokens, *shared]), return_inverse=True)
    total = np.bincount(at, np.concatenate([np.ones(sum(map(len, tokens))), *seen]), len(distinct)).clip(max=MOST_SEEN).astype(np.uint8)[at]
    rows, done, common = [], 0, sum(map(len, tokens))
    for part, own, ours in zip(parts, tokens, shared):
        times, again = total[done:done + len(own)], total[common:common + len(ours)]
        done, common = done + len(own), common + len(ours)
        keep = times > 1
        if keep.any() or len(ours):
            rows.append((part["slice"], pack(own[keep]), pack_refs(unpack_refs(part["refs"])[keep]), part["shared"],
                         times[keep].tobytes() + again.tobytes(), None, None))
    schema = table.schema.remove(0)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else schema.empty_table()


def _gather(percent: int, schema: pa.Schema):
    """For every document of a slice its size and, if enough of its tokens have others, those and their prefixes."""
    def run(table: pa.Table) -> pa.Table:
        parts = table.to_pylist() if table.num_rows == 1 else table.drop_columns("docs").to_pylist()
        own = next(i for i, p in enumerate(parts) if p["sizes"] is not None)
        docs = table["docs"].combine_chunks()[own].values
        number, sizes = parts[own]["slice"], parts[own]["sizes"]
        local, refs = unpack(parts[own]["tokens"]), unpack_refs(parts[own]["refs"])
        rest = [p for i, p in enumerate(parts) if i != own]
        found, shared = [unpack(p["tokens"]) for p in rest], [unpack(p["shared"]) for p in rest]
        seen = [np.frombuffer(p["seen"] or b"", np.uint8) for p in rest]
        known = np.concatenate([local[:0], *shared])
        order = np.argsort(known)
        times = np.concatenate([np.empty(0, np.uint8), *(s[len(f):] for s, f in zip(seen, found))])[order]
        tokens = np.concatenate([local, *found])
        times = np.concatenate([times[np.searchsorted(known[order], local)], *(s[:len(f)] for s, f in zip(seen, found))])
        refs = np.concatenate([refs, *(unpack_refs(p["refs"]) for p in rest)])
        order = np.lexsort((tokens, times, refs))
        ends = np.searchsorted(refs[order], np.arange(len(sizes) + 1))
        sets, prefixes = [], []
        for size, start, end in zip(sizes, ends, ends[1:]):
            length = end - start - least_shared(size, percent) + 1
            if size == 0 or length < 1:
                sets.append(None), prefixes.append(None)
                continue
            mine = tokens[order[start:end]]
            sets.append(pack(np.sort(mine)))
            prefixes.append([mine[:length].tolist(), *(mine[np.argsort(mine * np.uint64(o))[:length]].tolist() for o in ORDERS)])
        ids = (np.arange(len(sizes)) + (number << 20)).tolist()
        return pa.Table.from_arrays([docs, *(pa.array(v, f.type) for v, f in zip((ids, sizes, sets, prefixes), list(schema)[1:]))], schema=schema)

    return run


def _together(sets: DataFrame) -> DataFrame:
    """Add ``cluster`` to the sets that share a prefix token with others of their cluster under every order; drop the rest."""
    kept = sets.withColumn("cluster", F.lit(0).cast("long"))
    for i in range(len(ORDERS) + 1):
        postings = kept.select("cluster", "id", F.explode(F.col("prefixes")[i]).alias("token"))
        lowest = postings.groupBy("cluster", "token").agg(F.min("id").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1")
        links = postings.join(lowest, ["cluster", "token"]).where("id != lowest").select("id", "lowest").distinct()
        groups = connected_components(links, "id", "lowest")
        kept = materialize(kept.drop("cluster").join(groups.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id"))
    return kept


def _similar(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar sets of each cluster, compared exactly in tiles."""
    parts = sets.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_DOCS), F.ceil(F.sum("size") / TILE_TOKENS)).alias("parts"))
    tiles = materialize(sets.join(parts, "cluster").groupBy("cluster", F.pmod(F.xxhash64("id"), "parts").alias("part")).agg(
        F.collect_list(F.struct("id", "size", "tokens")).alias("tile")))
    others = tiles.select("cluster", F.col("part").alias("other_part"), F.col("tile").alias("other"))
    pairs = tiles.join(others, "cluster").where("part <= other_part").select("tile", "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, other in zip(batch.column(0), batch.column(1)):
                links = compare(tile.values, other.values, percent, VOCABULARY)
                yield pa.RecordBatch.from_arrays([*map(pa.array, links.T.copy())], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def compare(tile: pa.StructArray, other: pa.StructArray, percent: int, at_once: int) -> np.ndarray:
    """Links between the similar sets of two tiles, as many as keep together what is linked.

    Shared tokens are counted by products of 0/1 matrices with ``at_once`` tokens each.
    """
    sides = []
    for side in (tile, other):
        sets = [unpack(s) for s in side.field("tokens").to_pylist()]
        sides.append((side.field("id").to_numpy(), side.field("size").to_numpy(), np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))))
    (a, a_size, a_tokens, a_refs), (b, b_size, b_tokens, b_refs) = sides
    both = np.intersect1d(a_tokens, b_tokens)
    common = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(both), at_once):
        some = both[start:start + at_once]
        marks = []
        for tokens, refs, n in ((a_tokens, a_refs, len(a)), (b_tokens, b_refs, len(b))):
            at = np.minimum(np.searchsorted(some, tokens), len(some) - 1)
            hit = some[at] == tokens
            marks.append(np.zeros((n, len(some)), np.float32))
            marks[-1][refs[hit], at[hit]] = 1
        common += marks[0] @ marks[1].T
    i, j = np.nonzero(100 * common.astype(np.int64) >= percent * (a_size[:, None] + b_size[None, :] - common.astype(np.int64)))
    links = np.stack([a[i], b[j]], 1)[a[i] != b[j]]
    return spanning(links) if len(links) else np.empty((0, 2), np.int64)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, percent: int = 85,
                      name: str = "jaccard", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` (default: ``key``) of every document with struct ``name``.

    ``size``: number of distinct shingles of ``shingle`` words.  ``group``: the
    smallest key that the document reaches over links between sets whose
    intersection is at least ``percent`` of their union.  No pair is left out.

    Null and empty texts have no shingles and link with nothing; a text of fewer
    words than a shingle is one shingle.  Null keys are passed over, so a group
    of rows without keys is null.  Repeated rows are copies like any other.
    Shingles are compared by 48 bits of their hashes.
    """
    carry = [key] if carry is None else carry
    total = docs.agg(F.sum(F.octet_length(column(text)))).first()[0] or 0
    rows = docs.select(column(text).alias("text"), F.struct(column(key).alias("key"), F.struct(*map(column, carry)).alias("row")).alias("doc"))
    kind = StructType(rows.schema["doc"].dataType.fields)
    packed = rows.mapInArrow(_packing(shingle, total // RANGE_BYTES + 1, to_arrow_type(kind)), f"{PACKED}, docs array<{kind.simpleString()}>")
    counted = packed.groupBy("place").applyInArrow(_count_range, packed.drop("place").schema)
    schema = StructType().add("doc", kind).add("id", "long").add("size", "long").add("tokens", "binary").add("prefixes", ArrayType(ArrayType(LongType())))
    arrow = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in schema])
    marked = materialize(counted.groupBy("slice").applyInArrow(_gather(percent, arrow), schema))

    # Equal sets share all tokens, so they have equal tokens here; one of them stands for all.
    whole = F.octet_length("tokens") == F.col("size") * TOKEN_BYTES
    suspects = marked.where("tokens is not null").withColumn("same", F.when(whole, F.sha2("tokens", 256)).otherwise(F.col("id").cast("string")))
    firsts = materialize(suspects.groupBy("same").agg(F.min(F.struct("id", "size", "tokens", "prefixes")).alias("first")).select("same", "first.*"))
    groups = connected_components(_similar(_together(firsts.drop("same")), percent))
    labels = firsts.select("same", "id").join(groups, F.col("id") == F.col("node"), "left").select("same", F.coalesce("component", "id").alias("label"))
    members = materialize(suspects.select("id", "same", "doc.key").join(labels, "same").select("id", "key", "label"))
    lowest = members.groupBy("label").agg(F.min("key").alias("group"))
    named = members.join(lowest, "label").select(F.col("id").alias("of_id"), "group", F.lit(True).alias("named"))
    return marked.join(named, F.col("id") == F.col("of_id"), "left").select("doc.row.*", F.struct(
        "size", F.when(F.col("named"), F.col("group")).otherwise(F.col("doc.key")).alias("group")).alias(name))
