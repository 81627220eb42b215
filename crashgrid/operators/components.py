"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: every linked node with the smallest node it can reach.

    Alternates two steps until nothing changes: every node passes the smallest
    of its neighbours on to its larger neighbours, then to its smaller ones.
    Links turn into stars around the smallest node in a number of rounds that
    grows with the logarithm of the longest chain.  Each round is written to
    the shared folder, so a lost executor costs one round at most.  Null ends
    and links of a node to itself are ignored.
    """
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = materialize(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    before = None
    while (state := _state(pairs)) != before:
        before = state
        pairs = materialize(_to_smaller(_to_larger(pairs)))
    labels = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return labels.unionByName(pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _state(pairs: DataFrame) -> tuple:
    """Two tables of distinct links with the same state are equal, but for a hash collision."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _to_larger(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    return pairs.join(lowest, F.col("low") == F.col("node"), "left").select(
        "high", F.coalesce("lowest", "low").alias("low")).distinct()


def _to_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    moved = pairs.join(lowest, F.col("high") == F.col("node")).where(F.col("low") != F.col("lowest")).select(
        F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low"))).distinct()
