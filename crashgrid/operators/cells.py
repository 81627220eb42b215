"""Per-cell profiles: crash facts and condition windows rolled up to the map grid.

A cell key is ``(lat_bin, lon_bin, time_period)``.  Every roll-up is a single
hash aggregation with partial (map-side) aggregation, so a hot cell is combined
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import period_from_hour
from ..functions.geo import geo_bin
from ..functions.numeric import exact_avg, round_exact
from ..functions.severity import severity_weight
from ..session import materialize

CELL_KEY = ["lat_bin", "lon_bin", "time_period"]

# Crash-fact shares averaged per cell: output name -> 0/1 fact column.
SHARE_COLUMNS = {
    "pct_intersection_crash": "is_intersection_crash",
    "pct_pedestrian_involved": "pedestrian_involved",
    "pct_distraction_involved": "distraction_involved",
    "pct_drug_involved": "drug_involved",
    "pct_impaired_involved": "impaired_involved",
    "pct_speed_involved": "speed_involved",
    "pct_is_weekend": "is_weekend",
    "pct_is_rush_hour": "is_rush_hour",
}

# Attributes taken together from one fact row of the cell.
ROW_ATTRIBUTES = ["year", "month", "day", "municipality", "region", "crash_severity"]
# Attributes that take some non-null value of the cell.
NON_NULL_ATTRIBUTES = ["weather", "season", "road_condition", "road_surface"]

WEATHER_MEASURES = ["avg_temp", "avg_visibility", "avg_clouds", "max_rain", "max_snow"]
WEATHER_LABELS = ["last_weather", "last_weather_description"]
TRAFFIC_MEASURES = ["avg_speed", "avg_flow_speed", "avg_travel_time", "avg_flow_travel_time",
                    "avg_speed_diff", "had_closure"]
CONDITION_MEASURES = WEATHER_MEASURES + TRAFFIC_MEASURES

# Decimal places of rounded feature columns; unlisted columns stay unrounded.
ROUNDING = {
    "avg_visibility": 0, "avg_clouds": 1,
    "avg_temp": 2, "avg_speed": 2, "avg_travel_time": 2, "had_closure": 2,
    "avg_speed_limit": 2, "avg_severity_weight": 2, "avg_total_vehicles_involved": 2,
    "avg_total_casualty": 2, "avg_flow_speed": 2, "avg_flow_travel_time": 2,
    **{name: 2 for name in SHARE_COLUMNS},
}

PROFILE_COLUMNS = CELL_KEY + ROW_ATTRIBUTES + NON_NULL_ATTRIBUTES + [
    "total_crashes", "avg_severity_weight", "avg_speed_limit", "avg_total_vehicles_involved",
    "avg_total_casualty", *SHARE_COLUMNS]

FEATURE_COLUMNS = PROFILE_COLUMNS + CONDITION_MEASURES + WEATHER_LABELS


def with_grid(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.withColumns({"lat_bin": geo_bin(F.col(lat)), "lon_bin": geo_bin(F.col(lon))})


def profile_cells(facts: DataFrame) -> DataFrame:
    """Crash sum, severity weight, means, flag shares and attributes per cell."""
    gridded = with_grid(facts).withColumn("_weight", severity_weight(F.col("crash_severity")))
    aggs = [
        F.min(F.struct(*ROW_ATTRIBUTES)).alias("_row"),
        *[F.min(c).alias(c) for c in NON_NULL_ATTRIBUTES],
        F.sum("total_crashes").cast("long").alias("total_crashes"),
        F.avg("_weight").alias("avg_severity_weight"),
        F.avg("speed_limit_km_h").alias("avg_speed_limit"),
        F.avg("total_vehicles_involved").alias("avg_total_vehicles_involved"),
        F.avg("total_casualty").alias("avg_total_casualty"),
        *[F.avg(src).alias(name) for name, src in SHARE_COLUMNS.items()],
    ]
    out = gridded.groupBy(*CELL_KEY).agg(*aggs)
    return out.select(*CELL_KEY, *[F.col(f"_row.{c}").alias(c) for c in ROW_ATTRIBUTES],
                      *PROFILE_COLUMNS[len(CELL_KEY) + len(ROW_ATTRIBUTES):])


def rollup_weather(windows: DataFrame) -> DataFrame:
    """Unweighted means of minute weather windows per cell; labels are any non-null value."""
    gridded = with_grid(windows).withColumn("time_period", period_from_hour(F.col("hour")))
    return gridded.groupBy(*CELL_KEY).agg(
        *[exact_avg(F.col(c)).alias(c) for c in WEATHER_MEASURES],
        *[F.min(c).alias(c) for c in WEATHER_LABELS],
    )


def rollup_traffic(windows: DataFrame) -> DataFrame:
    """Means of minute traffic windows per cell, a recomputed speed difference and
    the number of closed windows."""
    gridded = with_grid(windows).withColumn("time_period", period_from_hour(F.col("hour")))
    return gridded.groupBy(*CELL_KEY).agg(
        exact_avg(F.col("avg_speed")).alias("avg_speed"),
        exact_avg(F.col("avg_flow_speed")).alias("avg_flow_speed"),
        exact_avg(F.col("avg_travel_time")).alias("avg_travel_time"),
        exact_avg(F.col("avg_flow_travel_time")).alias("avg_flow_travel_time"),
        exact_avg(F.col("avg_speed") - F.col("avg_flow_speed")).alias("avg_speed_diff"),
        F.sum("had_closure").cast("double").alias("had_closure"),
    )


def join_conditions(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Cell keys with both weather and traffic conditions (one row per key)."""
    return weather.join(traffic, on=CELL_KEY, how="inner")


def enrich_cells(profiles: DataFrame, conditions: DataFrame) -> DataFrame:
    """Attach conditions to every crash cell; cells without them get nulls."""
    return profiles.join(conditions, on=CELL_KEY, how="left")


def round_columns(df: DataFrame, digits: dict[str, int] = ROUNDING) -> DataFrame:
    return df.withColumns({c: round_exact(F.col(c), d) for c, d in digits.items() if c in df.columns})


def condition_fill_values(enriched: DataFrame) -> DataFrame:
    """One row: the mean of each condition measure and the most frequent value of
    each weather label over the enriched cells (ties to the smallest value)."""
    means = enriched.agg(*[exact_avg(F.col(c)).alias(f"_fill_{c}") for c in CONDITION_MEASURES])
    labels = enriched.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in WEATHER_LABELS])).alias("l")) \
        .where(F.col("l.value").isNotNull()).groupBy("l.name", "l.value").count()
    best = labels.groupBy("name").agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("value").alias("v"))).alias("m"))
    modes = best.agg(*[F.max(F.when(F.col("name") == c, F.col("m.v"))).alias(f"_fill_{c}") for c in WEATHER_LABELS])
    return means.crossJoin(modes)


def build_features(profiles: DataFrame, conditions: DataFrame) -> DataFrame:
    """The training table: enriched cells, conditions imputed, features rounded.

    Missing condition measures take their mean over the enriched cells (0 when
    none), missing weather labels their most frequent value (``Unknown`` when
    none).  The enriched cells are checkpointed once, so the fill statistics and
    the final projection read them instead of re-running the upstream plan.
    """
    enriched = materialize(enrich_cells(profiles, conditions))
    fills = condition_fill_values(enriched)
    filled = enriched.crossJoin(F.broadcast(fills)).withColumns({
        **{c: F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit(0.0)) for c in CONDITION_MEASURES},
        **{c: F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit("Unknown")) for c in WEATHER_LABELS},
    })
    return round_columns(filled).select(*FEATURE_COLUMNS)
