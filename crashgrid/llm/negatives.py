"""Hard negatives for contrastive training: exact search by inner product, block by block.

Vectors are put in the order of a Hilbert curve and stored as Parquet blocks,
one row each, with the lowest and highest value of every dimension.  From these
zone maps follow the least and greatest inner product that an anchor can have
with any vector of a block.  An anchor reads only blocks in which a score of the
windows that it looks for is possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.rows import column
from crashgrid.session import materialize

GRID_BITS = 2  # of each dimension's place on the curve
BLOCK_ROWS = 2048
PACK_ROWS = 512  # anchors that search together
LEAST, MOST = -(1 << 62), 1 << 62

BLOCK = "ids array<long>, labels array<long>, vectors binary, low array<long>, high array<long>"
FOUND = "anchor long, label long, slot int, id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of grid cells on the Hilbert curve, as bytes that sort in its order.

    Uses the transposed form of the index: exchange or invert the lower bits of
    the first axis by the bits of each axis, from the highest down, then take the
    Gray code.
    """
    axes = cells.T.astype(np.uint32).copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        below = np.uint32(bit - 1)
        for axis in axes:
            inside = (axis & np.uint32(bit)) > 0
            swap = np.where(inside, np.uint32(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inside, below, swap)
            axis ^= swap
        bit >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros(axes.shape[1], np.uint32)
    bit = 1 << (bits - 1)
    while bit > 1:
        flips ^= np.where(axes[-1] & np.uint32(bit), np.uint32(bit - 1), np.uint32(0))
        bit >>= 1
    axes ^= flips
    planes = [(axes >> np.uint32(b) & np.uint32(1)).astype(np.uint8) for b in reversed(range(bits))]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes), axis=0).T]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and whole-number ``vector`` (components times ``scale``, rounded down) of the rows that can take part."""
    values = column(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * F.lit(float(scale))))
    return vectors.where(column(key).isNotNull() & column(label).isNotNull() & column(vector).isNotNull() & finite).select(
        column(key).cast("long").alias("id"), column(label).cast("long").alias("label"), whole.alias("vector"))


def curve_blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows as stored blocks of at most ``size``, in the order of a Hilbert curve, with zone maps.

    The grid of the curve has its borders at each dimension's mean and one
    standard deviation beside it.
    """
    each = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread"))
    shape = each.orderBy("at").collect()  # one row per dimension
    mean, spread = (np.array([r[c] for r in shape]) for c in ("mean", "spread"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.clip(np.floor((_matrix(batch.column(2)) - mean) / np.maximum(spread, 1e-9)) + 2, 0, 3)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, GRID_BITS), pa.binary())], [*batch.schema.names, "curve"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                order = np.argsort(part.column(0).to_numpy(), kind="stable")  # within a block, equal scores go by id
                values = _matrix(part.column(2))[order].astype(np.int64)
                row = [part.column(0).to_numpy()[order], part.column(1).to_numpy()[order], values.tobytes(), values.min(0), values.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["ids", "labels", "vectors", "low", "high"])

    placed = materialize(rows.mapInArrow(place, "id long, label long, vector array<long>, curve binary"))
    ordered = placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").drop("curve")
    return materialize(ordered.mapInArrow(cut, BLOCK).withColumn("block", F.monotonically_increasing_id()))


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low + down @ high, up @ high + down @ low


def _vectors(scalar: pa.Scalar, rows: int) -> np.ndarray:
    """Stored whole numbers as doubles, whose products and sums are exact while they stay below 2 ** 53."""
    values = np.frombuffer(scalar.as_py(), np.int64).reshape(rows, -1).astype(np.float64)
    if values.size and np.abs(values).max() ** 2 * values.shape[1] >= 2 ** 50:
        raise ValueError("components are too large for exact scores; use a smaller scale")
    return values


def _needed(packs: DataFrame, blocks: DataFrame, first_only: bool) -> DataFrame:
    """``(pack, block)``: the blocks in which an anchor of the pack may find a score of its windows.

    With ``first_only`` just the block of the greatest possible score, to learn what later blocks have to beat.
    """
    zones = blocks.select("block", "low", "high")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pack, ids, vectors, wanted, block, low, high in zip(*batch.columns):
                least, most = bounds(_vectors(vectors, len(ids)), low.values.to_numpy(), high.values.to_numpy())
                windows = wanted.values.to_numpy().reshape(len(ids), -1, 2)
                hit = (windows[:, :, 0] <= most[:, None]) & (windows[:, :, 1] >= least[:, None])
                if hit.any():
                    rows.append((pack.as_py(), block.as_py(), float(most.mean())))
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["pack", "block", "promise"])

    # Only zone maps meet all anchors here, a few numbers for thousands of vectors.
    chosen = packs.select("pack", "ids", "vectors", "wanted").crossJoin(zones).mapInArrow(choose, "pack long, block long, promise double")
    return chosen.groupBy("pack").agg(F.max_by("block", "promise").alias("block")) if first_only else chosen.select("pack", "block")


def _search(packs: DataFrame, blocks: DataFrame, needed: DataFrame, count: int, same: bool) -> DataFrame:
    """The best ``count`` rows of each anchor's windows in the needed blocks: of the same label, or of others."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, anchor_labels, a, wanted, ids, labels, b in zip(*batch.columns):
                anchors, anchor_labels, ids, labels = (x.values.to_numpy() for x in (anchors, anchor_labels, ids, labels))
                windows = wanted.values.to_numpy().reshape(len(anchors), -1, 2)
                scores = (_vectors(a, len(anchors)) @ _vectors(b, len(ids)).T).astype(np.int64)
                fits = ((anchor_labels[:, None] == labels) == same) & (anchors[:, None] != ids)
                order = scores * len(ids) - np.arange(len(ids))  # higher scores first, then smaller ids
                found = []
                for slot in range(windows.shape[1]):
                    inside = fits & (scores >= windows[:, slot, :1]) & (scores <= windows[:, slot, 1:])
                    ranked = np.where(inside, order, np.iinfo(np.int64).min)
                    best = np.argpartition(-ranked - 1, min(count, len(ids)) - 1, axis=1)[:, :count]
                    i, k = np.nonzero(np.take_along_axis(inside, best, 1))
                    j = best[i, k]
                    found.append((anchors[i], anchor_labels[i], np.full(len(i), slot, np.int32), ids[j], scores[i, j]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "label", "slot", "id", "score"])

    read = needed.join(packs, "pack").join(blocks.select("block", F.col("ids").alias("of_ids"), F.col("labels").alias("of_labels"), F.col("vectors").alias("of_vectors")), "block")
    found = read.select("ids", "labels", "vectors", "wanted", "of_ids", "of_labels", "of_vectors").mapInArrow(scan, FOUND)
    best_first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def _windows(packs: DataFrame, wanted: DataFrame, slots: int) -> DataFrame:
    """``packs`` whose anchors look for the score windows in ``wanted`` (``anchor``, ``slot``, ``from``, ``to``); a missing one is empty."""
    each = packs.select("pack", F.posexplode("ids").alias("at", "anchor"))
    spans = wanted.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("slot", F.array("from", "to")))).alias("spans"))
    empty = F.array(F.lit(MOST), F.lit(LEAST))
    flat = F.flatten(F.array(*(F.coalesce(F.try_element_at("spans", F.lit(s)), empty) for s in range(slots))))
    lists = each.join(spans, "anchor", "left").groupBy("pack").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("at", flat.alias("w")))), lambda x: x["w"])).alias("wanted"))
    return materialize(packs.drop("wanted").join(lists, "pack"))


def mine_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Rows ``(anchor, positive, rank, negative, positive_score, negative_score)``.

    Scores are inner products of whole numbers, the components times ``scale``
    rounded down.  Each row for which ``anchors`` holds has as positives the
    ``positives`` best other rows of its label, and for each of these the
    ``negatives`` best rows of other labels that score ``low`` to ``high``
    percent of the positive.  Of equal scores the smaller key comes first.  All
    rows are searched, none is left out by approximation.

    Rows with a null key, label, vector or component, or one that is not finite,
    take no part.  Keys tell rows apart: rows with an anchor's own key are
    not compared with it.  Without usable rows the result is empty.
    """
    usable = materialize(usable_vectors(vectors.withColumn(label, column(label)), key, vector, label, scale))
    blocks = curve_blocks(usable, BLOCK_ROWS)
    starting = usable_vectors(vectors.where(anchors), key, vector, label, scale)
    packs = curve_blocks(starting, PACK_ROWS).select(F.col("block").alias("pack"), "ids", "labels", "vectors")
    packs = packs.withColumn("wanted", F.flatten(F.transform("ids", lambda _: F.array(F.lit(LEAST), F.lit(MOST)))))

    def best(packs: DataFrame, count: int, same: bool, slots: int, spans: DataFrame | None) -> DataFrame:
        # What the most promising block holds raises the lower end of the windows for all others.
        first = _search(packs, blocks, _needed(packs, blocks, True), count, same).where(F.col("rank") == count)
        reached = first.select("anchor", "slot", F.col("score").alias("reached"))
        if spans is None:
            spans = packs.select(F.explode("ids").alias("anchor")).select("anchor", F.lit(0).alias("slot"), F.lit(LEAST).alias("from"), F.lit(MOST).alias("to"))
        raised = spans.join(reached, ["anchor", "slot"], "left").select("anchor", "slot", F.coalesce("reached", "from").alias("from"), "to")
        packs = _windows(packs, raised, slots)
        return _search(packs, blocks, _needed(packs, blocks, False), count, same)

    near = materialize(best(packs, positives, True, 1, None).select(
        "anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    # Whole numbers, rounded up and down; floor of a quotient would lose digits.
    spans = near.select("anchor", "slot", (-F.expr(f"(-positive_score * {low} - pmod(-positive_score * {low}, 100)) div 100")).alias("from"),
                        F.expr(f"(positive_score * {high} - pmod(positive_score * {high}, 100)) div 100").alias("to"))
    hard = best(_windows(packs, spans, positives), negatives, False, positives, spans)
    return hard.select("anchor", "slot", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative"), F.col("score").alias("negative_score")).join(
        near, ["anchor", "slot"]).select("anchor", "positive", "rank", "negative", score, "negative_score")
