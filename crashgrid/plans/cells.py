"""Per-cell features, risk scores and tiers, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_avg
from ..operators import cells, nearest, risk, zones
from ..session import concurrently, materialize, table_path
from ..sources.tables import write_and_reload
from . import claims, feeds

# Columns of cell_features averaged into the training statistics.
TRAINING_MEANS = [
    "avg_speed_limit", "avg_total_vehicles_involved", "avg_total_casualty",
    "pct_intersection_crash", "pct_pedestrian_involved", "pct_distraction_involved",
    "pct_drug_involved", "pct_impaired_involved", "pct_speed_involved",
    "avg_speed", "avg_flow_speed", "avg_travel_time", "avg_flow_travel_time", "avg_speed_diff", "had_closure",
]
TRAINING_MODES = ["weather", "road_condition"]


def crash_cell_profile(spark: SparkSession, src: str) -> DataFrame:
    """Crash facts profiled per map cell and time of day."""
    return cells.profile_cells(claims.crash_fact_rows(spark, src))


def weather_cell_rollup(spark: SparkSession, src: str, stored: DataFrame | None = None) -> DataFrame:
    """Weather per cell and time of day from ``stored`` minute windows, else from those of all messages."""
    return cells.rollup_weather(feeds.weather_window_rows(spark, src) if stored is None else stored)


def traffic_cell_rollup(spark: SparkSession, src: str, stored: DataFrame | None = None) -> DataFrame:
    """Traffic per cell and time of day from ``stored`` minute windows, else from those of all messages."""
    return cells.rollup_traffic(feeds.traffic_window_rows(spark, src) if stored is None else stored)


def condition_cells(spark: SparkSession, src: str) -> DataFrame:
    """Cells and times of day with both weather and traffic conditions."""
    weather, traffic = concurrently(lambda: weather_cell_rollup(spark, src), lambda: traffic_cell_rollup(spark, src))
    return cells.join_conditions(weather, traffic)


def cell_feature_rows(spark: SparkSession, src: str) -> DataFrame:
    """The 39-column training table (checkpointed, not written as a named table).

    The crash-history branch and the live-conditions branch share no input, so
    they are computed as concurrent Spark jobs and joined afterwards.
    """
    profiles, conditions = concurrently(lambda: materialize(crash_cell_profile(spark, src)),
                                        lambda: materialize(condition_cells(spark, src)))
    return materialize(cells.build_features(profiles, conditions))


def cell_features(spark: SparkSession, src: str) -> DataFrame:
    """The training table, written as a table and read back."""
    return write_and_reload(spark, cell_feature_rows(spark, src), table_path(spark, src, "cell_features"))


def scored_cells(spark: SparkSession, src: str, features: DataFrame | None = None) -> DataFrame:
    feats = features if features is not None else cell_feature_rows(spark, src)
    return risk.with_risk_score(feats)


def tiered_cells(spark: SparkSession, src: str, features: DataFrame | None = None,
                 approximate: bool = False) -> DataFrame:
    """Feature rows with ``risk_score`` and ``hotspot_risk_level``."""
    scored = scored_cells(spark, src, features)
    cut = risk.approx_cutoffs(scored) if approximate else risk.exact_cutoffs(scored)
    return risk.label_tiers(scored, cut)


def hotspot_risk_tiers(spark: SparkSession, src: str) -> DataFrame:
    """Every cell scored by crashes times severity weight and tiered at the 50th/80th percentiles."""
    return tiered_cells(spark, src).select(*cells.CELL_KEY, "total_crashes", "avg_severity_weight",
                                           "risk_score", "hotspot_risk_level")


def risk_cutoffs(spark: SparkSession, src: str) -> DataFrame:
    return risk.exact_cutoffs(scored_cells(spark, src))


def risk_cutoffs_approx(spark: SparkSession, src: str) -> DataFrame:
    return risk.approx_cutoffs(scored_cells(spark, src))


def hotspot_risk_tiers_approx(spark: SparkSession, src: str) -> DataFrame:
    return tiered_cells(spark, src, approximate=True).select(*cells.CELL_KEY, "risk_score", "hotspot_risk_level")


def heatmap_points(spark: SparkSession, src: str) -> DataFrame:
    """Tier weights of located cells and the unweighted centre of all of them."""
    tiers = hotspot_risk_tiers(spark, src).where(F.col("lat_bin").isNotNull() & F.col("lon_bin").isNotNull())
    weight = (F.when(F.col("hotspot_risk_level") == "high", 5)
              .when(F.col("hotspot_risk_level") == "moderate", 3).otherwise(1)).cast("int")
    centre = tiers.agg(F.avg("lat_bin").alias("center_lat"), F.avg("lon_bin").alias("center_lon"))
    return tiers.crossJoin(F.broadcast(centre)).select(*cells.CELL_KEY, "hotspot_risk_level",
                                                       weight.alias("weight"), "center_lat", "center_lon")


def risk_tier_counts(spark: SparkSession, src: str) -> DataFrame:
    return hotspot_risk_tiers(spark, src).groupBy("hotspot_risk_level").agg(F.count(F.lit(1)).alias("cells"))


def risk_label_list(spark: SparkSession, src: str) -> DataFrame:
    """Distinct risk tier labels in code-point order."""
    levels = hotspot_risk_tiers(spark, src).select("hotspot_risk_level").where(
        F.col("hotspot_risk_level").isNotNull()).distinct()
    return levels.orderBy("hotspot_risk_level")


def labelled_cells(spark: SparkSession, src: str) -> DataFrame:
    """Feature rows with their risk score and tier."""
    return tiered_cells(spark, src)


def municipality_risk_summary(spark: SparkSession, src: str) -> DataFrame:
    """Cells per tier and summed crashes of each municipality."""
    rows = labelled_cells(spark, src)
    level = F.col("hotspot_risk_level")
    return rows.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(level == "low").alias("low_cells"),
        F.count_if(level == "moderate").alias("moderate_cells"),
        F.count_if(level == "high").alias("high_cells"),
        F.sum("total_crashes").cast("long").alias("total_crashes"))


def condition_coverage(spark: SparkSession, src: str) -> DataFrame:
    """Share of crash cells per time of day that have live conditions."""
    prof = crash_cell_profile(spark, src).select(*cells.CELL_KEY)
    cond = condition_cells(spark, src).select(*cells.CELL_KEY, F.lit(1).alias("_m"))
    joined = prof.join(cond, on=cells.CELL_KEY, how="left")
    out = joined.groupBy("time_period").agg(F.count(F.lit(1)).alias("crash_cells"),
                                            F.count("_m").alias("matched_cells"))
    return out.withColumn("matched_share", F.col("matched_cells") / F.col("crash_cells"))


def top_cells_by_period(spark: SparkSession, src: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-risk cells of each time of day (a top-k report)."""
    rows = hotspot_risk_tiers(spark, src).where(F.col("risk_score").isNotNull())
    ranked = top_k_per_group(rows, "time_period", [F.desc("risk_score"), F.asc_nulls_last("lat_bin"),
                                                    F.asc_nulls_last("lon_bin")], k)
    return ranked.select("time_period", "rank", "lat_bin", "lon_bin", "risk_score", "hotspot_risk_level")


def top_k_per_group(rows: DataFrame, group: str, order: list, k: int, spread: int = 64) -> DataFrame:
    """Top ``k`` rows per group, ranked 1..k.

    Rows are first ranked within ``spread`` hash slices of each group, keeping at
    most ``k`` per slice, so a group holding most rows is cut down in parallel;
    the final ranking only sees ``spread * k`` rows per group.
    """
    slice_ = F.pmod(F.xxhash64(*rows.columns), F.lit(spread))
    local = Window.partitionBy(group, "_slice").orderBy(*order)
    pruned = (rows.withColumn("_slice", slice_).withColumn("_r", F.row_number().over(local))
              .where(F.col("_r") <= k).drop("_slice", "_r"))
    final = Window.partitionBy(group).orderBy(*order)
    return pruned.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def training_stats_of(features: DataFrame) -> DataFrame:
    """Means and modes of the training table used to complete live rows (one row)."""
    row = features.agg(*[exact_avg(F.col(c)).alias(f"mean_{c}") for c in TRAINING_MEANS])
    for c in TRAINING_MODES:
        counts = features.where(F.col(c).isNotNull()).groupBy(c).count()
        mode = counts.agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(c).alias("v"))).alias("m"))
        row = row.crossJoin(mode.select(F.col("m.v").alias(f"mode_{c}")))
    return row


def training_feature_stats(spark: SparkSession, src: str) -> DataFrame:
    return training_stats_of(cell_feature_rows(spark, src))


def nearest_site_conditions(spark: SparkSession, src: str) -> DataFrame:
    """Every crash cell with the weather and traffic of the nearest polled cell at the same time of day.

    Most crash cells have no polling site of their own, and overall means say
    little about them.  ``distance_m`` tells how far the conditions come from.
    """
    profiles, conditions = concurrently(lambda: materialize(crash_cell_profile(spark, src).select(*cells.CELL_KEY)),
                                        lambda: materialize(condition_cells(spark, src)))
    return attach_nearest(profiles, conditions)


def attach_nearest(profiles: DataFrame, conditions: DataFrame) -> DataFrame:
    """Cell keys with the conditions of the nearest cell that has any; nulls where there is none."""
    chosen = nearest.nearest_sites(profiles, conditions, "time_period")
    measures = [*cells.WEATHER_MEASURES, *cells.WEATHER_LABELS, *cells.TRAFFIC_MEASURES]
    there = conditions.select(F.col("time_period"), F.col("lat_bin").alias("site_lat"), F.col("lon_bin").alias("site_lon"), *measures)
    known = chosen.join(there, on=["time_period", "site_lat", "site_lon"], how="inner")
    return profiles.join(known, on=cells.CELL_KEY, how="left").select(
        *cells.CELL_KEY, F.col("site_lat").alias("site_lat_bin"), F.col("site_lon").alias("site_lon_bin"), "distance_m", *measures)


def cell_risk_by_year(spark: SparkSession, src: str) -> DataFrame:
    """Crashes, risk score and tier of every cell and time of day per year, and the year in which it first was high."""
    return risk.yearly_risk(cells.with_grid(claims.crash_fact_rows(spark, src)))


def hotspot_zones(spark: SparkSession, src: str) -> DataFrame:
    """High-risk cells with the zone of touching high-risk cells that each belongs to, per time of day."""
    high = hotspot_risk_tiers(spark, src).where("hotspot_risk_level = 'high'")
    return zones.merge_cells(high).select("lat_bin", "lon_bin", "time_period", "zone_lat", "zone_lon", "zone_cells",
                                          "zone_crashes", "zone_risk_score")
