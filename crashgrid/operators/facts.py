"""Crash facts: the distinct linked claim-police rows with derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.severity import crash_severity
from ..functions.text import as_boolean, flag_if_equal
from .link import pair_claims_police

FACT_COLUMNS = [
    "latitude", "longitude", "year", "month", "day", "municipality", "region",
    "total_casualty", "is_intersection_crash", "street", "total_crashes", "cross_street",
    "weather", "road_condition", "road_surface", "speed_limit_km_h", "pedestrian_involved",
    "total_vehicles_involved", "distraction_involved", "drug_involved", "impaired_involved",
    "speed_involved", "is_weekend", "time_period", "is_rush_hour", "season", "crash_severity",
]

# Police columns that facts take over, beside those of the link to claims.
POLICE_COLUMNS = ["weather", "road_condition", "road_surface", "speed_limit_km_h",
                  "total_vehicles_involved", "distraction_involved", "drug_involved",
                  "impaired_involved", "speed_involved", "damage_severity"]


def claim_calendar(day: F.Column, month: F.Column, band: F.Column) -> dict[str, F.Column]:
    """Weekday, weekend, month, season, period and rush-hour columns of a claim."""
    day_numeric = dates.weekday_number(day)
    month_numeric = dates.month_number(month)
    return {
        "day_numeric": day_numeric,
        "is_weekend": dates.is_weekend_number(day_numeric),
        "month_numeric": month_numeric,
        "season": dates.season(month_numeric),
        "time_period": dates.period_from_band(band),
        "is_rush_hour": dates.rush_from_band(band),
    }


def build_facts(claims: DataFrame, police: DataFrame) -> DataFrame:
    """Distinct fact rows of prepared claims paired with prepared police rows."""
    claim_cols = ["latitude", "longitude", "day", "street", "cross_street", "total_crashes",
                  "is_intersection_crash", "time"]
    pairs = pair_claims_police(claims, police, claim_cols, POLICE_COLUMNS)
    cal = claim_calendar(F.lower("day"), F.col("month"), F.col("time"))
    derived = pairs.select(
        "latitude", "longitude", "year",
        F.col("month"),
        F.lower("day").alias("day"),
        F.col("municipality"),
        F.col("region"),
        "total_casualty",
        F.when(as_boolean(F.col("is_intersection_crash")), 1).otherwise(0).cast("int").alias("is_intersection_crash"),
        F.lower("street").alias("street"),
        "total_crashes",
        F.lower("cross_street").alias("cross_street"),
        F.lower("weather").alias("weather"),
        F.lower("road_condition").alias("road_condition"),
        F.lower("road_surface").alias("road_surface"),
        "speed_limit_km_h",
        F.when(F.col("pedestrian"), 1).otherwise(0).cast("int").alias("pedestrian_involved"),
        "total_vehicles_involved",
        flag_if_equal(F.col("distraction_involved"), "Yes").alias("distraction_involved"),
        flag_if_equal(F.col("drug_involved"), "Yes").alias("drug_involved"),
        flag_if_equal(F.col("impaired_involved"), "Yes").alias("impaired_involved"),
        flag_if_equal(F.lower("speed_involved"), "yes").alias("speed_involved"),
        cal["is_weekend"].alias("is_weekend"),
        cal["time_period"].alias("time_period"),
        cal["is_rush_hour"].alias("is_rush_hour"),
        cal["season"].alias("season"),
        crash_severity(F.col("total_casualty"), F.col("total_crashes"),
                       F.lower("damage_severity"), F.col("total_vehicles_involved")).alias("crash_severity"),
    )
    return derived.select(*FACT_COLUMNS).distinct()
