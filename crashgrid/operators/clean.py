"""Cleaning of the police extracts and the insurer claims extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import address, first_int, strip_non_ascii

# The 17 descriptive columns on which location and factors reports are linked.
REPORT_KEYS = [
    "region", "year", "month", "light", "accident_type", "collision_type",
    "crash_configuration", "pedestrian_involved", "road_condition", "weather",
    "road_surface", "speed_limit_km_h", "speed_advisory", "traffic_control",
    "traffic_flow", "total_casualty", "total_vehicles_involved",
]

# The six crash columns on which entities attach to linked reports.
ENTITY_KEYS = ["region", "year", "month", "accident_type", "collision_type", "crash_configuration"]

# Cause flags kept from the factors extract, in output order.
FACTOR_FLAGS = [
    "alcohol_involved", "distraction_involved", "driving_too_fast", "drug_involved",
    "exceeding_speed", "excessive_speed", "fell_asleep", "impaired_involved",
    "speed_involved", "driver_inattentive",
]

# Columns of a cleaned report before the speed zone is parsed, in output order.
_REPORT_COLUMNS = [
    "region", "year", "month", "light", "accident_type", "collision_type",
    "crash_configuration", "pedestrian_involved", "road_condition", "weather",
    "road_surface", "speed_advisory", "speed_zone", "traffic_control", "traffic_flow",
    "total_casualty", "total_vehicles_involved",
]

ENTITY_COLUMNS = ENTITY_KEYS + ["damage_location", "damage_severity", "pre_action"]

# Claims columns: output name -> source column of the insurer extract.
CLAIM_RENAMES = {
    "year": "date_of_loss_year",
    "crash_severity": "crash_severity",
    "day": "day_of_week",
    "crash_configuration": "derived_crash_configuration",
    "is_intersection_crash": "intersection_crash",
    "month": "month_of_year",
    "pedestrian_flag": "pedestrian_flag",
    "region": "region",
    "street": "street_full_name_ifnull",
    "time": "time_category",
    "municipality": "municipality_name",
    "total_crashes": "total_crashes",
    "total_victims": "total_victims",
    "latitude": "latitude",
    "cross_street": "cross_street_full_name",
    "longitude": "longitude",
}


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=columns or df.columns)


def _parse_report(df: DataFrame) -> DataFrame:
    parsed = df.withColumns({
        "speed_limit_km_h": first_int(F.col("speed_zone")),
        "traffic_flow": strip_non_ascii(F.col("traffic_flow")),
    })
    return parsed


def complete_location(raw: DataFrame) -> DataFrame:
    """Location rows with all 18 linking columns present, speed zone still raw."""
    columns = ["municipality"] + _REPORT_COLUMNS
    return drop_incomplete(raw.select(*columns), columns)


def clean_location(raw: DataFrame) -> DataFrame:
    """The 18 linking columns of the location extract, speed zone parsed to a limit."""
    out = _parse_report(complete_location(raw))
    return out.select("municipality", *[c for c in _REPORT_COLUMNS if c != "speed_zone"],
                      "speed_limit_km_h")


def clean_factors(raw: DataFrame) -> DataFrame:
    """Linking columns and ten cause flags of the factors extract."""
    columns = _REPORT_COLUMNS + FACTOR_FLAGS
    out = _parse_report(drop_incomplete(raw.select(*columns), columns))
    return out.select(*[c for c in _REPORT_COLUMNS if c != "speed_zone"],
                      "speed_limit_km_h", *FACTOR_FLAGS)


def clean_entity(raw: DataFrame) -> DataFrame:
    """Six crash keys plus damage and pre-action of every complete entity row."""
    return drop_incomplete(raw.select(*ENTITY_COLUMNS), ENTITY_COLUMNS)


def clean_claims(raw: DataFrame) -> DataFrame:
    """Renamed claims columns plus ``city``; nulls and repeats are kept."""
    cols = [F.col(src).alias(dst) for dst, src in CLAIM_RENAMES.items()]
    return raw.select(*cols).withColumn("city", address(F.col("street"), F.col("municipality")))


def snake_case(name: str) -> str:
    """``"Date Of Loss Year"`` -> ``"date_of_loss_year"``; brackets and symbols become separators."""
    out, prev_sep = [], True
    for ch in name.strip().lower():
        if ch.isalnum():
            out.append(ch)
            prev_sep = False
        elif not prev_sep:
            out.append("_")
            prev_sep = True
    return "".join(out).strip("_")


def standardize_names(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename headers to snake_case; ``overrides`` maps original headers to chosen names.

    Overrides for headers the frame does not have are ignored, so one mapping
    serves extracts that differ slightly.
    """
    overrides = overrides or {}
    return df.withColumnsRenamed({c: overrides.get(c, snake_case(c)) for c in df.columns})


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Lenient casts: a value that does not convert becomes null instead of failing the job."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})
