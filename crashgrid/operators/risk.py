"""Risk scores, percentile cut-offs and risk tiers of map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_exact
from ..functions.severity import severity_weight
from ..session import materialize

TIER_LABELS = ["low", "moderate", "high"]
TIER_PROBS = (0.5, 0.8)
_SCALE = 1_000_000  # cut-off shares are compared as exact integers of this scale
_ACCURACY = 10_000  # approximate percentiles miss their rank by at most one part in this many
_MARGIN = 0.001  # must exceed 1 / _ACCURACY


def risk_score(crashes, weight):
    """Crash count times mean severity weight; null if either is null."""
    return (crashes * weight).cast("double")


def with_risk_score(cells: DataFrame) -> DataFrame:
    return cells.withColumn("risk_score", risk_score(F.col("total_crashes"), F.col("avg_severity_weight")))


def exact_cutoffs(scores: DataFrame, column: str = "risk_score", probs=TIER_PROBS) -> DataFrame:
    """One row: for each p the smallest score s with at least a share p of scores <= s.

    Approximate percentiles just below and above each p enclose its cut-off.
    Scores outside are moved to the nearer edge, which changes no count at the
    cut-off, so only the distinct scores inside are sorted.  Columns ``q50``,
    ``q80`` (named by percent) and ``scored_cells``.
    """
    values = scores.select(F.col(column).alias("s")).where(F.col("s").isNotNull())
    edges = [min(1.0, max(0.0, p + side * _MARGIN)) for p in probs for side in (-1, 1)]
    found = values.agg(F.percentile_approx("s", edges, _ACCURACY).alias("edges"), F.count("s").alias("total")).first()
    if not found["total"]:
        return scores.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(_qname(p)) for p in probs],
                                                   F.lit(0).cast("long").alias("scored_cells"))
    enclosed = [F.struct(F.lit(_qname(p)).alias("cut"), F.lit(int(round(p * _SCALE)) * found["total"]).alias("need"),
                         F.least(F.greatest("s", F.lit(low)), F.lit(high)).alias("s"))
                for p, low, high in zip(probs, found["edges"][::2], found["edges"][1::2])]
    counts = values.select(F.inline(F.array(*enclosed))).groupBy("cut", "need", "s").agg(F.count(F.lit(1)).alias("n"))
    running = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("cut").orderBy("s")))
    reached = running.where(F.col("upto") * F.lit(_SCALE) >= F.col("need"))
    return reached.agg(*[F.min(F.when(F.col("cut") == _qname(p), F.col("s"))).alias(_qname(p)) for p in probs],
                       F.lit(found["total"]).cast("long").alias("scored_cells"))


def group_cutoffs(scores: DataFrame, by: str, column: str = "risk_score", probs=TIER_PROBS) -> DataFrame:
    """The exact cut-offs of :func:`exact_cutoffs` for every group, in one pass over all of them.

    One row per value of ``by`` (null is a group) with a score: ``q50``, ``q80``.
    As there, only scores between two approximate percentiles are sorted, so a
    group that holds most of the rows is no single task's work.
    """
    values = scores.select(F.col(by).alias("g"), F.col(column).alias("s")).where(F.col("s").isNotNull())
    edges = [min(1.0, max(0.0, p + side * _MARGIN)) for p in probs for side in (-1, 1)]
    found = values.groupBy(F.col("g").alias("of_g")).agg(F.percentile_approx("s", edges, _ACCURACY).alias("edges"), F.count("s").alias("total"))
    enclosed = F.array(*(F.struct(F.lit(_qname(p)).alias("cut"), (F.lit(int(round(p * _SCALE))) * F.col("total")).alias("need"),
                                  F.least(F.greatest("s", F.col("edges")[2 * i]), F.col("edges")[2 * i + 1]).alias("s"))
                         for i, p in enumerate(probs)))
    counts = values.join(found, F.col("g").eqNullSafe(F.col("of_g"))).select("g", F.inline(enclosed)).groupBy("g", "cut", "need", "s").agg(
        F.count(F.lit(1)).alias("n"))
    running = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("g", "cut").orderBy("s")))
    reached = running.where(F.col("upto") * F.lit(_SCALE) >= F.col("need"))
    return reached.groupBy(F.col("g").alias(by)).agg(*[F.min(F.when(F.col("cut") == _qname(p), F.col("s"))).alias(_qname(p)) for p in probs])


def yearly_risk(facts: DataFrame) -> DataFrame:
    """Risk of every map cell and time of day per year, tiered against the scores of the same year.

    ``facts`` are crash facts on the map grid.  ``first_high_year`` is the
    earliest year in which the cell was high: in that year its hotspot is new.
    """
    key = ["lat_bin", "lon_bin", "time_period"]
    yearly = facts.groupBy(*key, "year").agg(F.sum("total_crashes").cast("long").alias("total_crashes"),
                                             round_exact(F.avg(severity_weight(F.col("crash_severity"))), 2).alias("avg_severity_weight"))
    scored = materialize(with_risk_score(yearly))
    cuts = group_cutoffs(scored, "year").withColumnRenamed("year", "of_year")
    tiered = scored.join(cuts, F.col("year").eqNullSafe(F.col("of_year")), "left").withColumn(
        "hotspot_risk_level", tier(F.col("risk_score"), F.col("q50"), F.col("q80")))
    # A cell has one row per year, so its window is small.
    first_high = F.min(F.when(F.col("hotspot_risk_level") == "high", F.col("year"))).over(Window.partitionBy(*key))
    return tiered.withColumn("first_high_year", first_high).select(
        *key, "year", "total_crashes", "avg_severity_weight", "risk_score", "hotspot_risk_level", "first_high_year")


def approx_cutoffs(scores: DataFrame, column: str = "risk_score", probs=TIER_PROBS,
                   accuracy: int = 1000) -> DataFrame:
    """One row of approximate cut-offs (rank error at most 1/``accuracy``) and the count."""
    q = F.percentile_approx(F.col(column), list(probs), accuracy)
    row = scores.where(F.col(column).isNotNull()).agg(q.alias("q"), F.count(F.lit(1)).alias("scored_cells"))
    return row.select(*[F.col("q")[i].cast("double").alias(_qname(p)) for i, p in enumerate(probs)],
                      F.col("scored_cells").cast("long"))


def _qname(p: float) -> str:
    return f"q{int(round(p * 100))}"


def tier(score, q50, q80):
    """high above q80, moderate above q50, everything else (even null) low."""
    return (F.when(score > q80, "high").when(score > q50, "moderate").otherwise("low"))


def label_tiers(scored: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Attach ``hotspot_risk_level`` using a one-row cut-off frame (broadcast)."""
    joined = scored.crossJoin(F.broadcast(cutoffs.select("q50", "q80")))
    return joined.withColumn("hotspot_risk_level", tier(F.col("risk_score"), F.col("q50"), F.col("q80"))) \
        .drop("q50", "q80")
