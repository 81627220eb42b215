"""Minute windows kept as sums and counts, so that late readings can be merged into them.

A mean cannot take up another reading, a sum and a count can.  Each window has
one stored part from the stream and, once repaired, one from its late readings.
A repair replaces the late part as a whole, so running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import local_calendar, LOCAL_ZONE
from ..functions.numeric import EXACT
from . import windows

KEY = ["window_start", *windows.POINT]
STREAM, LATE = "stream", "late"

# Window columns and the readings' columns that they are made from.
MEANS = {
    "weather": {"avg_temp": "temp", "avg_visibility": "visibility", "avg_clouds": "clouds"},
    "traffic": {"avg_speed": "current_speed", "avg_flow_speed": "free_flow_speed", "avg_travel_time": "current_travel_time",
                "avg_flow_travel_time": "free_flow_travel_time", "avg_speed_diff": "speed_diff"},
}
GREATEST = {"weather": {"max_rain": "rain", "max_snow": "snow"}, "traffic": {"had_closure": "road_closure"}}
LEAST = {"weather": {"last_weather": "weather", "last_weather_description": "weather_description", "municipality": "name"}, "traffic": {}}
COLUMNS = {"weather": windows.WEATHER_WINDOW_COLUMNS, "traffic": windows.TRAFFIC_WINDOW_COLUMNS}
VALUE = {"weather": "avg_temp", "traffic": "avg_speed"}


def _sums(exact: Column, total: Column, exact_n: Column, n: Column) -> Column:
    return F.struct(F.try_sum(exact).alias("exact"), F.sum(total).alias("total"), F.sum(exact_n).alias("exact_n"), F.sum(n).alias("n"))


def window_parts(readings: DataFrame, feed: str, part: str) -> DataFrame:
    """Mergeable state of every minute window of the readings, marked as ``part``."""
    def start(name: str) -> Column:
        exact = F.col(name).try_cast(EXACT)
        return _sums(exact, F.col(name).cast("double"), exact.isNotNull().cast("long"), F.col(name).isNotNull().cast("long"))

    lowered = lambda name: F.col(name) if name == "name" else F.lower(name)
    timed = readings.where(F.col("event_time").isNotNull()).withColumn("window_start", F.date_trunc("minute", "event_time"))
    return timed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        *(start(c).alias(out) for out, c in MEANS[feed].items()),
        *(F.max(F.col(c).cast("double")).alias(out) for out, c in GREATEST[feed].items()),
        *(F.min(lowered(c)).alias(out) for out, c in LEAST[feed].items()),
    ).withColumn("part", F.lit(part))


def _mean(state: Column) -> Column:
    whole = (state["exact_n"] == state["n"]) & state["exact"].isNotNull()
    return F.try_divide(F.when(whole, state["exact"].cast("double")).otherwise(state["total"]), state["n"])


def merged_windows(parts: DataFrame, feed: str) -> DataFrame:
    """Minute windows, with the columns of the stored window table and their number of ``readings``."""
    again = lambda c: _sums(F.col(f"{c}.exact"), F.col(f"{c}.total"), F.col(f"{c}.exact_n"), F.col(f"{c}.n"))
    whole = parts.groupBy(*KEY).agg(
        F.sum("readings").alias("readings"), *(again(c).alias(c) for c in MEANS[feed]),
        *(F.max(c).alias(c) for c in GREATEST[feed]), *(F.min(c).alias(c) for c in LEAST[feed]))
    end = F.col("window_start") + F.expr("INTERVAL 1 minute")
    return whole.withColumns({"window_end": end, **{c: _mean(F.col(c)) for c in MEANS[feed]}, **local_calendar(F.col("window_start"), LOCAL_ZONE)}) \
        .select(*COLUMNS[feed], "readings")


def repair_report(parts: DataFrame, feed: str) -> DataFrame:
    """Windows with late readings: how many there were, and the feed's main mean before and after the repair."""
    value = VALUE[feed]
    stored = merged_windows(parts.where(F.col("part") == STREAM), feed).select(*KEY, F.col("readings").alias("stored_readings"), F.col(value).alias("stored_value"))
    late = parts.where(F.col("part") == LATE).select(*KEY, F.col("readings").alias("late_readings"))
    repaired = merged_windows(parts, feed).select(*KEY, F.col(value).alias("repaired_value"))
    # Each side has one row per window, so they meet in a grouping, in which null coordinates match.
    found = ["stored_readings", "late_readings", "stored_value", "repaired_value"]
    together = stored.unionByName(late, allowMissingColumns=True).unionByName(repaired, allowMissingColumns=True)
    compared = together.groupBy(*KEY).agg(*(F.max(c).alias(c) for c in found)).where("late_readings is not null")
    return compared.select(F.lit(feed).alias("feed"), *KEY, F.coalesce("stored_readings", F.lit(0)).cast("long").alias("stored_readings"), *found[1:])
