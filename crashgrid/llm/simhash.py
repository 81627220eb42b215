"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Distinct fingerprints are laid out in tiles of equal population counts, taken
over four blocks of 16 bits.  Two fingerprints differ in at least as many bits
as their population counts do, so only tiles whose counts lie within the radius
are compared, and those exactly, by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from crashgrid.llm.rows import add_results, column, fresh_name
from crashgrid.operators.components import connected_components
from crashgrid.session import materialize

SEED = 42
HASHES_AT_ONCE = 50_000
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
TILE = 2_000


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of one text: a bit is set if it is set in over half the shingles' hashes.

    A-Z are lower-cased and words are runs of anything but ASCII white space.  A
    text of fewer words than ``shingle`` is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = max(len(words) - shingle + 1, 1)
    votes = np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    for done in range(0, size, HASHES_AT_ONCE):
        some = np.fromiter(hashes, np.uint64, min(HASHES_AT_ONCE, size - done))
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > size, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text", name: str = "simhash",
                     carry: list[str] | None = None) -> DataFrame:
    """Add ``name.bits``, the fingerprint of each whole text as a long."""
    return add_results(docs, [text], name, StructType([StructField("bits", LongType())]),
                       lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]], carry)


def near_links(fingerprints: DataFrame, radius: int, bits: str = "bits") -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``radius`` bits of one another.

    Of each pair of tiles only as many links come back as are needed to keep
    what is linked there together, so large groups give few rows.
    """
    populations = [F.bit_count(F.shiftrightunsigned(bits, i * BLOCK_BITS).bitwiseAND(2 ** BLOCK_BITS - 1)).cast("int")
                   for i in range(BLOCKS)]
    rows = fingerprints.select(column(bits).cast("long").alias("bits"), F.array(*populations).alias("counts"))
    sizes = rows.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    tiles = materialize(
        rows.join(sizes, "counts").groupBy("counts", F.pmod(F.xxhash64("bits"), "parts").alias("part"))
        .agg(F.collect_list("bits").alias("tile")))
    # Each unordered pair of counts once: the first difference that is not zero is positive.
    steps = [s for s in product(range(-radius, radius + 1), repeat=BLOCKS)
             if sum(map(abs, s)) <= radius and s >= (0,) * BLOCKS]
    offsets = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    moved = tiles.select("tile", F.col("part").alias("own"), F.explode(offsets).alias("step"), F.col("counts").alias("at")).select(
        F.zip_with("at", "step", lambda x, y: x + y).alias("counts"), F.col("tile").alias("other"), "own",
        F.forall("step", lambda x: x == 0).alias("same"))
    pairs = tiles.join(moved, "counts").where(~F.col("same") | (F.col("own") <= F.col("part"))).select("tile", "other")
    return pairs.mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.empty((0, 2), np.int64)]
        for tile, other in zip(batch.column(0), batch.column(1)):
            x, y = tile.values.to_numpy(), other.values.to_numpy()
            # Unsigned, as numpy counts the bits of a signed number's absolute value.
            i, j = np.nonzero(np.bitwise_count((x[:, None] ^ y[None, :]).view(np.uint64)) <= radius)
            links = np.stack([x[i], y[j]], 1)[x[i] != y[j]]
            if len(links):
                found.append(spanning(links))
        yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(found).T.copy())], ["a", "b"])


def spanning(links: np.ndarray) -> np.ndarray:
    """Links from every node to the smallest node that it can reach over the given links."""
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    lowest = np.arange(len(nodes))
    while True:
        new = lowest.copy()
        np.minimum.at(new, a, lowest[b])
        np.minimum.at(new, b, lowest[a])
        new = new[new]
        if (new == lowest).all():
            break
        lowest = new
    linked = lowest != np.arange(len(nodes))
    return np.stack([nodes[linked], nodes[lowest[linked]]], 1)


def _groups(marked: DataFrame, key: str, name: str, radius: int) -> DataFrame:
    """For every distinct fingerprint of ``marked`` its component and the component's smallest key."""
    distinct = materialize(marked.groupBy(F.col(f"`{name}`.bits").alias("of_bits")).agg(F.min(column(key)).alias("first")))
    links = connected_components(near_links(distinct, radius, "of_bits"))
    whole = distinct.join(links, distinct.of_bits == links.node, "left").select(
        "of_bits", "first", F.coalesce("component", "of_bits").alias("component"))
    return whole.select("of_bits", "component").join(whole.groupBy("component").agg(F.min("first").alias("group")), "component")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2,
                    name: str = "simhash", carry: list[str] | None = None) -> DataFrame:
    """Add to every document its fingerprint ``name.bits`` and ``name.group``, the smallest key of its group.

    Fingerprints within ``radius`` bits are linked; a group is all that is
    linked directly or through others.  Equal fingerprints, of exact copies and
    of empty or null texts, fall into one group before anything is compared.
    Null keys are passed over; a group without any other key has group null.
    """
    kept = docs.columns if carry is None else carry
    hidden = fresh_name(docs, "group_key")
    marked = materialize(add_fingerprints(docs.withColumn(hidden, column(key)), shingle, text, name, [*kept, hidden]))
    groups = _groups(marked, hidden, name, radius)
    return marked.join(groups, marked[name].bits == groups.of_bits).select(
        *(marked[c] for c in kept), marked[name].withField("group", groups["group"]).alias(name))


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                        radius: int = 2) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest key.

    Of several rows with that key the first read stays; null keys come last.
    """
    name, row = fresh_name(docs, "simhash"), fresh_name(docs, "row_number")
    marked = materialize(add_fingerprints(docs.withColumn(row, F.monotonically_increasing_id()), shingle, text, name))
    narrow = marked.select(column(key).alias("key"), column(row).alias("row"), column(name))
    first = F.min(F.struct(F.col("key").isNull(), "key", "row")).getField("row").alias("first_row")
    firsts = narrow.join(_groups(narrow, "key", name, radius), F.col(f"`{name}`.bits") == F.col("of_bits")).groupBy("component").agg(first)
    return marked.join(firsts, column(row) == F.col("first_row"), "left_semi").select(*map(column, docs.columns))
