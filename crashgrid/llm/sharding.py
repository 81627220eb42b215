"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in the order of their keys.  A Feistel network permutes the
numbers, and the permuted number gives a row's shard and its slot there, so
where a row lies can be computed from its number, the row count and the seed.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.rows import column, fresh_name
from crashgrid.session import materialize

ROUNDS = 4
STEPS = 64
WITHIN = (1 << 33) - 1


def number_rows(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``, each row's place from 0 in the order of the given columns, nulls first.

    Rows are sorted in ranges, and each range starts where those before it end,
    so no task sees more than its range.  Ties, however many, spread over
    ranges; which of the tied rows comes first is left open.
    """
    tie, part, place = (fresh_name(rows, c) for c in ("tie", "part", "place"))
    stored = materialize(rows.withColumn(tie, F.monotonically_increasing_id()))
    keys = [*map(column, order), F.col(tie)]
    ranged = materialize(stored.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(part, F.spark_partition_id())
                         .withColumn(place, F.monotonically_increasing_id().bitwiseAND(WITHIN)))
    sizes = ranged.groupBy(F.col(part).alias("of_part")).agg(F.count(F.lit(1)).alias("size"))
    # One row per range.
    starts = sizes.select("of_part", (F.sum("size").over(Window.orderBy("of_part")) - F.col("size")).alias("start"))
    return ranged.join(F.broadcast(starts), ranged[part] == starts["of_part"]).select(
        *(ranged[c] for c in rows.columns), (starts["start"] + ranged[place]).alias(name))


def permuted(number: Column, total: int, seed: int) -> Column:
    """A pseudo-random permutation of 0 to ``total - 1``.

    The network works on a rectangle of slightly more cells than rows; a number
    that lands outside the rows walks on along its cycle until it is inside.
    """
    high = isqrt(max(total, 1) - 1) + 1
    low = -(-max(total, 1) // high)

    def turn(cell: Column, i: Column) -> Column:
        moved = F.pmod(cell["high"] + F.pmod(F.xxhash64(cell["low"], i, F.lit(seed)), F.lit(high)), F.lit(high))
        return F.struct(moved.alias("high"), F.pmod(
            cell["low"] + F.pmod(F.xxhash64(i, moved, F.lit(seed)), F.lit(low)), F.lit(low)).alias("low"))

    def network(x: Column) -> Column:
        cell = F.struct(F.floor(x / low).cast("long").alias("high"), (x % low).cast("long").alias("low"))
        return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), cell, turn, lambda c: c["high"] * low + c["low"])

    def walk(x: Column) -> Column:
        end = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), x, lambda y, _: F.when(y < total, y).otherwise(network(y)))
        return F.when(end < total, end).otherwise(F.raise_error(F.lit("a cycle walk did not end")).cast("long"))

    first = network(number)
    # Fewer than one number in sqrt(total) has to walk.
    return F.when(first < total, first).otherwise(walk(first))


def assign_shards(rows: DataFrame, shards: int, order: list[str], seed: int = 42, name: str = "placed") -> DataFrame:
    """Add struct ``name`` with ``number``, ``shard`` and ``slot`` to every row.

    Shards differ by one row at most, and slots count from 0 without gaps.  The
    same keys, seed and number of shards always give the same places, however
    the rows are stored; ``order`` should tell rows apart for that.  Only the
    given rows are moved, so pass the columns that are needed and no texts.
    """
    number = fresh_name(rows, "number")
    numbered = number_rows(rows, order, number)
    total = numbered.count()
    place = fresh_name(numbered, "place")
    return numbered.withColumn(place, permuted(F.col(number), total, seed)).select(*map(column, rows.columns), F.struct(
        F.col(number).alias("number"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col(place) / shards).cast("long").alias("slot")).alias(name))
