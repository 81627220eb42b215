"""Linking police reports, entities and insurer claims by descriptive columns.

The sources share no crash identifier, so they are linked by equality on
descriptive columns and the joins are many-to-many.  Downstream results are
sets of distinct rows, so each join input is first reduced to the columns that
matter and de-duplicated; the set of results is unchanged while the join
fan-out shrinks.  Null keys never match (plain equi-joins).
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import as_boolean
from ..session import materialize, shuffled
from .clean import ENTITY_KEYS, FACTOR_FLAGS, REPORT_KEYS
from .impute import exclude_containing

# The eight columns on which claims and police rows are linked.
CLAIM_LINK_KEYS = ["municipality", "year", "month", "region", "crash_configuration",
                   "total_casualty", "pedestrian", "crash_severity"]

# What entities add to linked reports.
ENTITY_EXTRAS = ["damage_location", "damage_severity", "pre_action"]

# Police columns from which the claim link keys are made.
POLICE_LINK_SOURCES = ["municipality", "year", "month", "region", "crash_configuration",
                       "total_casualty", "pedestrian_involved", "accident_type"]


def link_reports(location: DataFrame, factors: DataFrame, flags: list[str] = FACTOR_FLAGS) -> DataFrame:
    """Every pair of location and factors rows equal on the 17 report keys."""
    loc = location.select(*REPORT_KEYS, "municipality")
    fac = factors.select(*REPORT_KEYS, *flags)
    return loc.join(shuffled(fac), on=REPORT_KEYS, how="inner").select(*REPORT_KEYS, "municipality", *flags)


def link_entities(location: DataFrame, factors: DataFrame, entity: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct ``columns`` (default: all) of linked location, factors and entity rows.

    Every input is cut to what a later join or the result needs and made
    distinct before it is joined, so repeats never multiply.
    """
    columns = columns or [*REPORT_KEYS, "municipality", *FACTOR_FLAGS, *ENTITY_EXTRAS]
    wanted = [c for c in FACTOR_FLAGS if c in columns]
    reports = link_reports(location.select(*REPORT_KEYS, "municipality").distinct(),
                           factors.select(*REPORT_KEYS, *wanted).distinct(), wanted)
    reports = _distinct_columns(reports, [c for c in reports.columns if c in columns or c in ENTITY_KEYS])
    extras = [c for c in ENTITY_EXTRAS if c in columns]
    entities = entity.select(*ENTITY_KEYS, *extras).distinct()
    return _distinct_columns(reports.join(shuffled(entities), on=ENTITY_KEYS, how="inner"), columns)


def count_entity_links(location: DataFrame, factors: DataFrame, entity: DataFrame, extras: list[str]) -> DataFrame:
    """How many rows of :func:`link_entities` have each combination of claim link columns, vehicles and ``extras``.

    Each side is counted per key and the counts are multiplied (``links``), so no linked row is made.
    """
    reports = factors.select(*REPORT_KEYS, *FACTOR_FLAGS).distinct().groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("reports"))
    entities = entity.select(*ENTITY_KEYS, *ENTITY_EXTRAS).distinct().groupBy(*ENTITY_KEYS, *extras).agg(F.count(F.lit(1)).alias("entities"))
    kept = list(dict.fromkeys([*POLICE_LINK_SOURCES, *ENTITY_KEYS, "total_vehicles_involved"]))
    linked = location.select(*REPORT_KEYS, "municipality").distinct().join(shuffled(reports), on=REPORT_KEYS, how="inner")
    narrowed = linked.groupBy(*kept).agg(F.sum("reports").alias("reports"))
    return narrowed.join(shuffled(entities), on=ENTITY_KEYS, how="inner").select(*kept, *extras, (F.col("reports") * F.col("entities")).alias("links"))


def _distinct_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of distinct ``rows``, made distinct again only where a column was dropped."""
    narrowed = rows.select(*columns)
    return narrowed.distinct() if set(rows.columns) - set(columns) else narrowed


def prepare_claims(claims_clean: DataFrame) -> DataFrame:
    """Claims side of the claim-police link: complete, known, case-folded rows."""
    complete = claims_clean.dropna(how="any")
    known = exclude_containing(complete, "municipality", "UNKNOWN")
    return known.withColumns({
        "municipality": F.lower("municipality"),
        "region": F.lower("region"),
        "month": F.lower("month"),
        "crash_configuration": F.lower("crash_configuration"),
        "crash_severity": F.lower("crash_severity"),
        "pedestrian": as_boolean(F.col("pedestrian_flag")),
    }).drop("pedestrian_flag").withColumnRenamed("total_victims", "total_casualty")


def prepare_police(entity_links: DataFrame) -> DataFrame:
    """Police side of the claim-police link: case-folded, accident type as severity."""
    return entity_links.withColumns({
        "region": F.lower("region"),
        "month": F.lower("month"),
        "municipality": F.lower("municipality"),
        "crash_configuration": F.lower("crash_configuration"),
        "crash_severity": F.lower("accident_type"),
        "pedestrian": as_boolean(F.col("pedestrian_involved")),
    }).drop("accident_type")


def count_police_matches(claims: DataFrame, police: DataFrame) -> DataFrame:
    """For each distinct prepared claim, the number of police rows (the sum of ``links``) that it matches.

    The police side is first summed per link key, so no claim-police pair is
    ever materialised; the join is then one-to-one on the key.
    """
    per_key = police.groupBy(*CLAIM_LINK_KEYS).agg(F.sum("links").alias("police_matches"))
    distinct_claims = claims.distinct()
    joined = distinct_claims.join(shuffled(per_key), on=CLAIM_LINK_KEYS, how="left")
    return joined.withColumn("police_matches", F.coalesce("police_matches", F.lit(0)).cast("long"))


def closest_police_keys(claims: DataFrame, police: DataFrame) -> DataFrame:
    """For each distinct combination of link keys of claims, the keys on which its closest police rows differ.

    Closest are the police rows that equal the claim on the most keys; null
    equals nothing.  ``failed_keys`` lists the others in link order, and a claim
    whose closest rows fail on different keys has several lists.  Without police
    rows all keys fail.

    Keys are left out one by one: all choices of seven keys are joined first,
    then of six for the claims still open, and so on.  Each choice is reduced to
    its distinct values before it is joined, so hot values cost one row.
    """
    n = len(CLAIM_LINK_KEYS)
    still_open = materialize(claims.select(*CLAIM_LINK_KEYS).distinct())
    known = materialize(police.select(*CLAIM_LINK_KEYS).distinct())
    found = []
    for size in range(n, 0, -1):
        choices = list(combinations(range(n), size))

        def projected(rows: DataFrame, *keep) -> DataFrame:
            parts = [F.struct(F.lit(i).alias("choice"), *(F.col(c) if k in kept else F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                                          for k, c in enumerate(CLAIM_LINK_KEYS))) for i, kept in enumerate(choices)]
            complete = F.array(*(reduce(Column.__and__, [F.col(CLAIM_LINK_KEYS[k]).isNotNull() for k in kept]) for kept in choices))
            usable = F.filter(F.array(*parts), lambda part: F.element_at(complete, part["choice"] + 1))
            return rows.select(*keep, F.explode(usable).alias("part"))

        whole = F.struct(*CLAIM_LINK_KEYS).alias("claim")
        hits = projected(still_open, whole).join(shuffled(projected(known).distinct()), on="part", how="inner")
        failed = F.array(*(F.array(*(F.lit(c) for k, c in enumerate(CLAIM_LINK_KEYS) if k not in kept)).cast("array<string>") for kept in choices))
        hits = materialize(hits.select("claim", F.element_at(failed, F.col("part.choice") + 1).alias("failed_keys")).distinct())
        found.append(hits)
        same = reduce(Column.__and__, [still_open[c].eqNullSafe(F.col(f"claim.{c}")) for c in CLAIM_LINK_KEYS])
        still_open = materialize(still_open.join(shuffled(hits.select("claim").distinct()), same, "left_anti"))
        if still_open.isEmpty():
            break
    found.append(still_open.select(F.struct(*CLAIM_LINK_KEYS).alias("claim"), F.array(*map(F.lit, CLAIM_LINK_KEYS)).alias("failed_keys")))
    return reduce(DataFrame.unionByName, found).select("claim.*", "failed_keys")


def pair_claims_police(claims: DataFrame, police: DataFrame,
                       claim_columns: list[str], police_columns: list[str]) -> DataFrame:
    """Claim-police pairs on the eight link keys, each side reduced to the listed columns."""
    left = claims.select(*CLAIM_LINK_KEYS, *claim_columns).distinct()
    right = police.select(*CLAIM_LINK_KEYS, *police_columns).distinct()
    return left.join(shuffled(right), on=CLAIM_LINK_KEYS, how="inner")


def region_month_pairs(claims_raw: DataFrame, entity_raw: DataFrame) -> DataFrame:
    """Size of the exploratory claim x entity join per (year, region, month).

    Both sides are counted per upper-cased key first; pairs are the product of
    the two counts, so the quadratic join itself is never run.
    """
    c = (claims_raw.select(F.col("date_of_loss_year").alias("year"),
                           F.upper("region").alias("region"),
                           F.upper("month_of_year").alias("month"))
         .groupBy("year", "region", "month").agg(F.count(F.lit(1)).alias("claim_rows")))
    e = (entity_raw.select("year", F.upper("region").alias("region"), F.upper("month").alias("month"))
         .groupBy("year", "region", "month").agg(F.count(F.lit(1)).alias("entity_rows")))
    joined = c.join(e, on=["year", "region", "month"], how="inner")
    return joined.withColumn("pairs", F.col("claim_rows") * F.col("entity_rows"))
