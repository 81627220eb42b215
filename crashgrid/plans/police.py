"""Police extracts: cleaning, speed-limit imputation and report linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import first_int, strip_non_ascii
from ..operators import clean, impute, link, profile
from ..session import materialize, table_path
from ..sources.tables import read_table, write_and_reload

UNKNOWN = "UNKNOWN"


def _raw(spark: SparkSession, src: str, name: str) -> DataFrame:
    return read_table(spark, src, name)


def police_location_clean(spark: SparkSession, src: str) -> DataFrame:
    """Clean location extract (18 linking columns), written as a table."""
    out = clean.clean_location(_raw(spark, src, "police_location"))
    return write_and_reload(spark, out, table_path(spark, src, "police_location_clean"), codec="lz4")


def police_factors_clean(spark: SparkSession, src: str) -> DataFrame:
    """Clean factors extract (linking keys and ten cause flags), written as a table."""
    out = clean.clean_factors(_raw(spark, src, "police_factors"))
    return write_and_reload(spark, out, table_path(spark, src, "police_factors_clean"), codec="lz4")


def police_entity_clean(spark: SparkSession, src: str) -> DataFrame:
    """Clean entity extract (six crash keys, damage and pre-action), written as a table."""
    out = clean.clean_entity(_raw(spark, src, "police_entity"))
    return write_and_reload(spark, out, table_path(spark, src, "police_entity_clean"), codec="lz4")


def unknown_municipality_filter(spark: SparkSession, src: str) -> DataFrame:
    """Complete location rows without municipalities containing UNKNOWN (case-sensitive)."""
    rows = clean.complete_location(_raw(spark, src, "police_location"))
    return impute.exclude_containing(rows, "municipality", UNKNOWN).select("municipality", "year", "speed_zone")


def known_locations(spark: SparkSession, src: str) -> DataFrame:
    """Cleaned location rows of known municipalities."""
    return impute.exclude_containing(clean.clean_location(_raw(spark, src, "police_location")),
                                     "municipality", UNKNOWN)


def speed_limit_null_counts(spark: SparkSession, src: str) -> DataFrame:
    """Missing and present speed limits per municipality."""
    counts = impute.null_counts(known_locations(spark, src), "speed_limit_km_h", "municipality")
    return counts.select("municipality", F.col("null_count").alias("null_speed_count"),
                         F.col("value_count").alias("total_count"))


def usable_locations(spark: SparkSession, src: str, rule: str = "all_null") -> DataFrame:
    """Known locations without municipalities that never have a speed limit."""
    return impute.drop_sparse_groups(known_locations(spark, src), "speed_limit_km_h", "municipality", rule)


def sparse_municipality_removal(spark: SparkSession, src: str) -> DataFrame:
    return usable_locations(spark, src).select("municipality", "speed_limit_km_h", "year")


def speed_limit_group_mode(spark: SparkSession, src: str) -> DataFrame:
    """Most frequent speed limit per municipality, null competing as a value."""
    modes = impute.group_mode(usable_locations(spark, src), "speed_limit_km_h", "municipality")
    return modes.select("municipality", F.col("mode_value").cast("int").alias("mode_speed_limit"),
                        F.col("mode_count").cast("long"))


def imputed_locations(spark: SparkSession, src: str) -> DataFrame:
    """Usable locations with speed limits filled: municipality mode, then global mode."""
    rows = usable_locations(spark, src).withColumn("speed_limit_before", F.col("speed_limit_km_h"))
    step1 = materialize(impute.impute_group_mode(rows, "speed_limit_km_h", "municipality"))
    return impute.impute_global_mode(step1, ["speed_limit_km_h"])


def speed_limit_imputation(spark: SparkSession, src: str) -> DataFrame:
    return imputed_locations(spark, src).select("municipality", "year", "speed_limit_before", "speed_limit_km_h")


def clean_factor_rows(spark: SparkSession, src: str) -> DataFrame:
    return clean.clean_factors(_raw(spark, src, "police_factors"))


def police_report_link(spark: SparkSession, src: str) -> DataFrame:
    """Imputed location rows paired with factors rows on the 17 report keys."""
    return link.link_reports(imputed_locations(spark, src), clean_factor_rows(spark, src))


def entity_links(spark: SparkSession, src: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct ``columns`` (default: all) of linked reports and entities."""
    entity = clean.clean_entity(_raw(spark, src, "police_entity"))
    return materialize(link.link_entities(imputed_locations(spark, src), clean_factor_rows(spark, src), entity, columns))


def entity_link_counts(spark: SparkSession, src: str, extras: list[str]) -> DataFrame:
    """Number of linked police rows per claim link columns, vehicles and ``extras`` of the entities."""
    return link.count_entity_links(imputed_locations(spark, src), clean_factor_rows(spark, src),
                                   clean.clean_entity(_raw(spark, src, "police_entity")), extras)


def entity_link(spark: SparkSession, src: str) -> DataFrame:
    """Distinct linked reports extended with matching entities' damage columns."""
    return entity_links(spark, src)


def speed_zone_parse_audit(spark: SparkSession, src: str) -> DataFrame:
    """Each distinct speed-zone text, its parsed limit and its rows per extract."""
    loc = _raw(spark, src, "police_location").select("speed_zone", F.lit(1).alias("l"), F.lit(0).alias("f"))
    fac = _raw(spark, src, "police_factors").select("speed_zone", F.lit(0).alias("l"), F.lit(1).alias("f"))
    counts = loc.unionByName(fac).groupBy("speed_zone").agg(
        F.sum("l").cast("long").alias("location_rows"), F.sum("f").cast("long").alias("factors_rows"))
    return counts.select("speed_zone", first_int(F.col("speed_zone")).alias("speed_limit_km_h"),
                         "location_rows", "factors_rows")


def traffic_flow_ascii_audit(spark: SparkSession, src: str) -> DataFrame:
    """How stripping non-ASCII characters changes each raw traffic-flow value."""
    both = (_raw(spark, src, "police_location").select("traffic_flow")
            .unionByName(_raw(spark, src, "police_factors").select("traffic_flow")))
    counts = both.where(F.col("traffic_flow").isNotNull()).groupBy("traffic_flow").agg(
        F.count(F.lit(1)).alias("rows"))
    cleaned = strip_non_ascii(F.col("traffic_flow"))
    return counts.select("traffic_flow", cleaned.alias("cleaned"),
                         (cleaned != F.col("traffic_flow")).alias("changed"), "rows")


def police_null_profile(spark: SparkSession, src: str) -> DataFrame:
    """Null counts of every column of the three police extracts."""
    parts = [profile.null_profile(_raw(spark, src, name), label=name)
             for name in ("police_location", "police_factors", "police_entity")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_year_counts(spark: SparkSession, src: str) -> DataFrame:
    return profile.value_counts(_raw(spark, src, "police_entity"), "year")


def accident_type_counts(spark: SparkSession, src: str) -> DataFrame:
    return profile.value_counts(_raw(spark, src, "police_entity"), "accident_type")


def vehicle_type_counts(spark: SparkSession, src: str) -> DataFrame:
    return profile.value_counts(_raw(spark, src, "police_entity"), "vehicle_type")


def entity_numeric_correlations(spark: SparkSession, src: str) -> DataFrame:
    """Pearson correlations of the entity extract's numeric columns."""
    return profile.correlations(_raw(spark, src, "police_entity"), ["year", "entity_count", "vehicle_model_year"])


def crash_cause_trends(spark: SparkSession, src: str) -> DataFrame:
    """Vehicles and people per year and contributing factor, the share with severe damage, and the year before.

    A factor counts once per row, in whichever of the four columns it stands.
    """
    factors = F.array_distinct(F.array(*(f"contributing_factor_{i}" for i in range(1, 5))))
    severe = F.lower("damage_severity").isin("severe", "demolished(repair impractical)")
    count = F.coalesce("entity_count", F.lit(0))
    named = _raw(spark, src, "police_entity").select("year", F.explode(factors).alias("factor"), count.alias("n"), severe.alias("severe"))
    yearly = named.where("factor IS NOT NULL").groupBy("year", "factor").agg(
        F.sum("n").cast("long").alias("entities"), F.sum(F.when(F.col("severe"), F.col("n")).otherwise(0)).cast("long").alias("severe_entities"))
    # One row per year and factor: few, however many crashes there are.
    years = Window.partitionBy("factor").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("entities").over(years))
    return yearly.select("year", "factor", "entities", "severe_entities",
                         F.try_divide("severe_entities", "entities").alias("severe_share"), before.alias("previous_entities"))
