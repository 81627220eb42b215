"""Repair of stored minute windows with messages that came too late for the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells, repair
from ..session import concurrently, materialize, run_path, table_path
from ..sources.tables import write_and_reload
from ..streaming import store
from . import feeds

PART_KEY = [*repair.KEY, "part"]


def store_windows(readings: DataFrame, feed: str, path: str) -> None:
    """Begin a window store with the readings that were on time."""
    store.write_batch(repair.window_parts(readings, feed, repair.STREAM), 0, path)


def repair_windows(late: DataFrame, feed: str, path: str) -> None:
    """Merge all late readings known so far into the store at ``path``.

    Windows that had late readings only are added, others with late readings
    are replaced, and the rest stays as it is.
    """
    newest = stored_parts(late.sparkSession, path).agg(F.max(store.BATCH)).first()[0]
    store.write_batch(repair.window_parts(late, feed, repair.LATE), (newest or 0) + 1, path)


def stored_parts(spark: SparkSession, path: str) -> DataFrame:
    return store.read_latest(spark, path, PART_KEY)


def repaired_conditions(spark: SparkSession, weather_path: str, traffic_path: str) -> DataFrame:
    """Conditions per cell and time of day, from the two stores alone."""
    weather = cells.rollup_weather(repair.merged_windows(stored_parts(spark, weather_path), "weather"))
    traffic = cells.rollup_traffic(repair.merged_windows(stored_parts(spark, traffic_path), "traffic"))
    return cells.join_conditions(weather, traffic)


def stored_window_repair(spark: SparkSession, src: str) -> DataFrame:
    """Store the windows as the stream would leave them, repair them, and list every repaired window.

    The cell conditions are then made anew from the stores and written as the
    table ``condition_cells_repaired``.
    """
    folder = run_path(spark, src, "stored_window_repair")
    audit = materialize(feeds.late_message_audit(spark, src).select("feed", "partition", "offset").distinct())

    def mend(feed: str, readings) -> DataFrame:
        rows, late = readings(spark, src), audit.where(F.col("feed") == feed)
        store_windows(rows.join(late, ["partition", "offset"], "left_anti"), feed, f"{folder}/{feed}")
        repair_windows(rows.join(late, ["partition", "offset"], "left_semi"), feed, f"{folder}/{feed}")
        return repair.repair_report(stored_parts(spark, f"{folder}/{feed}"), feed)

    weather, traffic = concurrently(lambda: mend("weather", feeds.weather_readings), lambda: mend("traffic", feeds.traffic_readings))
    write_and_reload(spark, repaired_conditions(spark, f"{folder}/weather", f"{folder}/traffic"), table_path(spark, src, "condition_cells_repaired"))
    return weather.unionByName(traffic)
