"""Group statistics and imputation of missing values.

Per-group statistics are computed with a (map-side combined) aggregation and
joined back, never with a window over raw rows: a hot group holding a third of
all rows then costs one partial aggregate per task instead of one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclude_containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """Drop rows whose ``column`` contains ``text`` (case-sensitive); nulls drop too."""
    return df.where(~F.col(column).contains(text))


def null_counts(df: DataFrame, column: str, by: str) -> DataFrame:
    """Per group: rows where ``column`` is null and rows where it is not."""
    return df.groupBy(by).agg(
        F.count_if(F.col(column).isNull()).alias("null_count"),
        F.count(F.col(column)).alias("value_count"),
    )


def drop_sparse_groups(df: DataFrame, column: str, by: str, rule: str = "all_null") -> DataFrame:
    """Remove every row of groups selected by a null-count rule on ``column``.

    ``all_null`` drops groups without a single value; ``half_null`` drops groups
    whose null count equals their value count.
    """
    counts = null_counts(df, column, by)
    if rule == "all_null":
        sparse = counts.where(F.col("value_count") == 0)
    elif rule == "half_null":
        sparse = counts.where(F.col("null_count") == F.col("value_count"))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return df.join(sparse.select(by), on=by, how="left_anti")


def group_mode(df: DataFrame, column: str, by: str) -> DataFrame:
    """Most frequent value of ``column`` per group, null competing as a value.

    Ties go to the smallest value, with null last.  The ranking runs over the
    per-(group, value) counts, which stay small however large a group is.
    """
    counts = df.groupBy(by, column).agg(F.count(F.lit(1)).alias("mode_count"))
    order = Window.partitionBy(by).orderBy(F.desc("mode_count"), F.asc_nulls_last(column))
    return (counts.withColumn("_rank", F.row_number().over(order))
            .where("_rank = 1")
            .select(by, F.col(column).alias("mode_value"), "mode_count"))


def global_mode(df: DataFrame, column: str) -> DataFrame:
    """One row: the most frequent non-null value of ``column`` (ties to the smallest)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col(column).alias("v"))).alias("m"))
    return best.select(F.col("m.v").alias(column))


def impute_group_mode(df: DataFrame, column: str, by: str) -> DataFrame:
    """Fill a null ``column`` with its group's mode (which may itself be null)."""
    modes = group_mode(df, column, by).select(by, "mode_value")
    return (df.join(modes, on=by, how="left")
            .withColumn(column, F.coalesce(F.col(column), F.col("mode_value")))
            .drop("mode_value"))


def impute_global_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with each column's global non-null mode (one broadcast row)."""
    stats = None
    for c in columns:
        mode = global_mode(df, c).withColumnRenamed(c, f"_mode_{c}")
        stats = mode if stats is None else stats.crossJoin(mode)
    filled = df.crossJoin(F.broadcast(stats))
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_mode_{c}")) for c in columns})
    return filled.drop(*[f"_mode_{c}" for c in columns])
