"""Descriptive profiles of the raw extracts: counts, pivots, correlations, nulls."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_avg


def value_counts(df: DataFrame, column: str, name: str = "rows", keep_null: bool = False) -> DataFrame:
    """Rows per distinct value of ``column``; nulls left out unless ``keep_null``."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values with rank (ties by value ascending)."""
    counts = value_counts(df, column)
    top = counts.orderBy(F.desc("rows"), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(column)))
    return top.select(rank.cast("int").alias("rank"), column, "rows")


def pivot_sum(df: DataFrame, row: str, col: str, value: str, col_values: dict[str, str]) -> DataFrame:
    """Sum of ``value`` per ``row`` against listed ``col`` values, one column each.

    Conditional sums in one aggregation: a row value whose pairs are all
    missing still gets a row, and a cell without a non-null value stays null.
    """
    aggs = [F.sum(F.when(F.col(col) == F.lit(v), F.col(value))).cast("long").alias(alias)
            for v, alias in col_values.items()]
    return df.where(F.col(row).isNotNull()).groupBy(row).agg(*aggs)


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    All pairs come from one aggregation of co-moment sums; the coefficient is
    null for fewer than two rows or a constant column.
    """
    aggs = []
    pairs = list(product(columns, columns))
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        tag = f"{a}__{b}"
        aggs += [F.count(x).alias(f"n_{tag}"),
                 F.covar_samp(x, y).alias(f"c_{tag}"),
                 F.stddev_samp(x).alias(f"sa_{tag}"),
                 F.stddev_samp(y).alias(f"sb_{tag}")]
    stats = df.agg(*aggs)
    rows = []
    for a, b in pairs:
        tag = f"{a}__{b}"
        denom = F.col(f"sa_{tag}") * F.col(f"sb_{tag}")
        corr = F.when((F.col(f"n_{tag}") >= 2) & (denom > 0), F.col(f"c_{tag}") / denom)
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                             corr.alias("correlation"), F.col(f"n_{tag}").cast("long").alias("pairs")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def agreement(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` equals ``b`` exactly (null counts as different), and all rows."""
    return df.agg(F.count_if(F.col(a) == F.col(b)).cast("long").alias("same_rows"),
                  F.count(F.lit(1)).cast("long").alias("total_rows"))


def null_profile(df: DataFrame, label: str | None = None) -> DataFrame:
    """Nulls per column in one pass: one row per column with nulls and rows."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("nulls"))
            for i, c in enumerate(df.columns)]
    out = stats.select(F.explode(F.array(*rows)).alias("r"), "rows").select("r.*", F.col("rows").cast("long"))
    if label is not None:
        out = out.select(F.lit(label).alias("extract"), "*")
    return out


def summarize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"k{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("rows").cast("long").alias("rows"),
                     F.col(f"k{i}").cast("long").alias("non_null"), F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"k{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                     F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
            for i, c in enumerate(columns)]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def shared_ranks(counts: DataFrame, by: str, value: str, out: str) -> DataFrame:
    """Add ``out``: place of each row within its group, greatest ``value`` first, nulls last, equal values sharing a place.

    Only distinct values are put in order, so a group with most of the rows is still ranked in parallel.
    """
    sizes = counts.groupBy(F.col(by).alias("of_group"), F.col(value).alias("of_value")).agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("of_group").orderBy(F.desc_nulls_last("of_value")).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("of_group", "of_value", (F.coalesce(F.sum("size").over(before), F.lit(0)) + 1).cast("int").alias(out))
    return counts.join(places, counts[by].eqNullSafe(places["of_group"]) & counts[value].eqNullSafe(places["of_value"])).drop("of_group", "of_value")


def column_shifts(training: DataFrame, live: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """One row per column: how far the live values lie from the training values.

    Numeric columns have both means and their difference in standard deviations
    of the training values; it is null if these are all equal or a side has no
    values.  Categorical columns have the share of live rows whose value does
    not occur in training.
    """
    def melt(df: DataFrame, *stats) -> DataFrame:
        row = df.agg(*(stat(F.col(c)).alias(f"{name}_{c}") for c in numeric for name, stat in stats))
        return row.select(F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), *(F.col(f"{name}_{c}").alias(name) for name, _ in stats)) for c in numeric))))

    varied = lambda c: F.when(F.min(c) != F.max(c), F.stddev_samp(c))
    numbers = melt(training, ("training_mean", exact_avg), ("spread", varied)).join(melt(live, ("live_mean", exact_avg)), "feature")
    shift = F.round((F.col("live_mean") - F.col("training_mean")) / F.col("spread"), 3) + F.lit(0.0)

    each = F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in categorical)))
    known = training.select(each).distinct().withColumn("known", F.lit(True))
    seen = live.select(each).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    unseen = seen.join(known, ["feature", "value"], "left").groupBy("feature").agg(
        (F.sum(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("unseen_share"))
    names = live.sparkSession.createDataFrame([(c,) for c in categorical], "feature string")
    return numbers.select("feature", "training_mean", "live_mean", shift.alias("shift")).unionByName(
        names.join(unseen, "feature", "left"), allowMissingColumns=True)


def column_profile(df: DataFrame, label: str) -> DataFrame:
    """One row per column: its ``position`` from 1, the table's rows, and its filled and distinct values.

    Values are counted per column first and the counts added up, so that one
    pass serves all columns and no task holds a column's values.
    """
    each = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                     for i, c in enumerate(df.columns, 1)))
    counts = df.select(F.inline(each)).groupBy("position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("position", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"))
    # An empty table has its columns too.
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns, 1)), "position int, column_name string")
    return names.join(found, ["position", "column_name"], "left").select(
        F.lit(label).alias("extract"), "column_name", "position", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "filled", "distinct_values")))
