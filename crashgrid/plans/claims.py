"""Insurer claims: cleaning, calendar features, linking to police rows, crash facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.geo import geo_bin
from ..functions.severity import crash_severity
from ..operators import clean, facts, link, profile
from ..session import materialize, shuffled, table_path
from ..sources.tables import read_table, write_and_reload
from . import police

BANDS = {  # output column -> three-hour band of the claims extract
    "h00_02": "00:00-02:59", "h03_05": "03:00-05:59", "h06_08": "06:00-08:59",
    "h09_11": "09:00-11:59", "h12_14": "12:00-14:59", "h15_17": "15:00-17:59",
    "h18_20": "18:00-20:59", "h21_23": "21:00-23:59",
}

NUMERIC_CLAIM_COLUMNS = ["total_crashes", "total_victims", "latitude", "longitude"]


def raw_claims(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "crash_claims")


def clean_claim_rows(spark: SparkSession, src: str) -> DataFrame:
    return clean.clean_claims(raw_claims(spark, src))


def claims_clean(spark: SparkSession, src: str) -> DataFrame:
    """Renamed and labelled claims, nulls and repeats kept, written as a table."""
    return write_and_reload(spark, clean_claim_rows(spark, src), table_path(spark, src, "claims_clean"), codec="lz4")


def claims_distinct_rows(spark: SparkSession, src: str) -> DataFrame:
    """Distinct clean claims rows with their number of copies."""
    rows = clean_claim_rows(spark, src)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def claim_calendar_features(spark: SparkSession, src: str) -> DataFrame:
    """Weekday, weekend, month, season, period and rush-hour flags of every claim."""
    rows = raw_claims(spark, src).select(F.lower("day_of_week").alias("day"), F.lower("month_of_year").alias("month"),
                                         F.col("time_category").alias("time"))
    cal = facts.claim_calendar(F.col("day"), F.col("month"), F.col("time"))
    return rows.select("day", "month", "time", *[cal[c].alias(c) for c in
                       ("day_numeric", "is_weekend", "month_numeric", "season", "time_period", "is_rush_hour")])


def claim_cell_counts(spark: SparkSession, src: str) -> DataFrame:
    """Claims and crashes per map cell and time of day."""
    rows = raw_claims(spark, src).withColumn("time_period", dates.period_from_band(F.col("time_category")))
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("time_period").isNotNull())
    rows = rows.withColumns({"lat_bin": geo_bin(F.col("latitude")), "lon_bin": geo_bin(F.col("longitude"))})
    return rows.groupBy("lat_bin", "lon_bin", "time_period").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.sum("total_crashes").cast("long").alias("total_crashes"))


def prepared_claims(spark: SparkSession, src: str) -> DataFrame:
    return link.prepare_claims(clean_claim_rows(spark, src))


def prepared_police(spark: SparkSession, src: str, columns: list[str] | None = None) -> DataFrame:
    """Linked police rows ready to meet claims; with ``columns``, only those, the link's own and no repeats."""
    return link.prepare_police(police.entity_links(spark, src, columns and [*link.POLICE_LINK_SOURCES, *columns]))


def counted_police(spark: SparkSession, src: str, extras: tuple[str, ...] = ()) -> DataFrame:
    """Linked police rows ready to meet claims, counted (``links``) instead of listed."""
    return link.prepare_police(police.entity_link_counts(spark, src, list(extras)))


def claims_police_link(spark: SparkSession, src: str) -> DataFrame:
    """Per distinct prepared claim, the number of linked police rows it matches."""
    counted = link.count_police_matches(prepared_claims(spark, src), counted_police(spark, src))
    return counted.select("municipality", "year", "month", "region", "latitude", "longitude", "time", "day",
                          "street", "total_crashes", "police_matches")


def claims_without_police(spark: SparkSession, src: str) -> DataFrame:
    """Distinct prepared claims that match no police row, with the link keys on which the closest rows differ.

    Shows which linking column to mend: a key that fails alone is often spelled
    differently in the two sources.
    """
    claims, reports = materialize(prepared_claims(spark, src).distinct()), materialize(counted_police(spark, src))
    closest = link.closest_police_keys(claims, reports).where(F.size("failed_keys") > 0)
    keys = [F.col(f"c.{c}").eqNullSafe(F.col(f"k.{c}")) for c in link.CLAIM_LINK_KEYS]
    rows = claims.alias("c").join(shuffled(closest.alias("k")), keys).select("c.*", "k.failed_keys")
    named = F.transform("failed_keys", lambda key: F.when(key == "pedestrian", "pedestrian_flag").otherwise(key))
    return rows.select("municipality", "year", "month", "region", "crash_configuration", "total_casualty",
                       F.col("pedestrian").alias("pedestrian_flag"), "crash_severity", "day", "time", "street", "cross_street",
                       "is_intersection_crash", "total_crashes", "latitude", "longitude", "city", named.alias("failed_keys"))


def crash_severity_rules(spark: SparkSession, src: str) -> DataFrame:
    """Severity class and pair count per distinct (casualty, crashes, damage, vehicles)."""
    claims = prepared_claims(spark, src).select(*link.CLAIM_LINK_KEYS, "total_crashes")
    pol = counted_police(spark, src, ("damage_severity",))
    # Counting pairs needs multiplicities, not sets: count each side per
    # (key, attributes) first and multiply, so no pair is materialised.
    c = claims.groupBy(*claims.columns).agg(F.count(F.lit(1)).alias("nc"))
    p = (pol.withColumn("damage_severity", F.lower("damage_severity"))
         .groupBy(*link.CLAIM_LINK_KEYS, "damage_severity", "total_vehicles_involved")
         .agg(F.sum("links").alias("np")))
    pairs = c.join(shuffled(p), on=link.CLAIM_LINK_KEYS, how="inner")
    combos = pairs.groupBy("total_casualty", "total_crashes", "damage_severity", "total_vehicles_involved").agg(
        F.sum(F.col("nc") * F.col("np")).cast("long").alias("pair_count"))
    return combos.select("total_casualty", "total_crashes", "damage_severity", "total_vehicles_involved",
                         crash_severity(F.col("total_casualty"), F.col("total_crashes"), F.col("damage_severity"),
                                        F.col("total_vehicles_involved")).alias("crash_severity"),
                         "pair_count")


def crash_fact_rows(spark: SparkSession, src: str) -> DataFrame:
    """Distinct crash facts (checkpointed, not written as a named table)."""
    return materialize(facts.build_facts(prepared_claims(spark, src), prepared_police(spark, src, facts.POLICE_COLUMNS)))


def crash_facts(spark: SparkSession, src: str) -> DataFrame:
    """Impute, link and derive the distinct fact table, written as a table."""
    return write_and_reload(spark, crash_fact_rows(spark, src), table_path(spark, src, "crash_facts"), codec="lz4")


def severity_by_conditions(spark: SparkSession, src: str) -> DataFrame:
    """Facts and crashes per road weather, road condition and severity."""
    return crash_fact_rows(spark, src).groupBy("weather", "road_condition", "crash_severity").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("total_crashes").cast("long").alias("crashes"))


def region_month_pair_counts(spark: SparkSession, src: str) -> DataFrame:
    """Claim-entity pair counts of the exploratory year/region/month join."""
    return link.region_month_pairs(raw_claims(spark, src), read_table(spark, src, "police_entity"))


def claim_severity_counts(spark: SparkSession, src: str) -> DataFrame:
    return profile.value_counts(raw_claims(spark, src), "crash_severity")


def claim_month_counts(spark: SparkSession, src: str) -> DataFrame:
    return profile.value_counts(raw_claims(spark, src), "month_of_year")


def weekday_band_pivot(spark: SparkSession, src: str) -> DataFrame:
    """Claim crashes by day of week against the eight time bands."""
    return profile.pivot_sum(raw_claims(spark, src), "day_of_week", "time_category", "total_crashes",
                             {band: name for name, band in BANDS.items()})


def municipality_name_agreement(spark: SparkSession, src: str) -> DataFrame:
    return profile.agreement(raw_claims(spark, src), "municipality_with_boundary", "municipality_name")


def claims_null_profile(spark: SparkSession, src: str) -> DataFrame:
    return profile.null_profile(raw_claims(spark, src))


def claims_summary(spark: SparkSession, src: str) -> DataFrame:
    return profile.summarize(raw_claims(spark, src), NUMERIC_CLAIM_COLUMNS)


def top_municipalities(spark: SparkSession, src: str) -> DataFrame:
    return profile.top_values(raw_claims(spark, src), "municipality_name", 10)


def claim_link_coverage(spark: SparkSession, src: str) -> DataFrame:
    """Per municipality: distinct prepared claims, those matching at least one police row, and the share.

    Linkage has no crash identifier to rely on, so this is the monitor of how
    much of the insurer history the police causes actually reach.
    """
    counted = link.count_police_matches(prepared_claims(spark, src), counted_police(spark, src))
    out = counted.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("police_matches") > 0).alias("linked_claims"))
    return out.withColumn("linked_share", F.col("linked_claims") / F.col("claims"))


def municipality_trend(spark: SparkSession, src: str) -> DataFrame:
    """Per municipality and year: crash facts, summed crashes and the severity mix.

    Shows whether a municipality's hotspots are growing or fading and whether
    its crashes are getting more severe.
    """
    facts_ = crash_fact_rows(spark, src)
    sev = F.col("crash_severity")
    return facts_.groupBy("municipality", "year").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("total_crashes").cast("long").alias("crashes"),
        F.count_if(sev == "severe").alias("severe_facts"),
        F.count_if(sev == "moderate").alias("moderate_facts"),
        F.count_if(sev == "minor").alias("minor_facts"))
