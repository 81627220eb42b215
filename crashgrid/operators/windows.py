"""Event-time windows over decoded feed readings, for batches and streams alike.

Windows are keyed by the event-time ``window`` struct plus the grid point, so a
stream with a watermark can close and evict them, and the same function gives
the complete result over a batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import LOCAL_ZONE, local_calendar
from ..functions.numeric import exact_avg

POINT = ["latitude", "longitude"]
CALENDAR_COLUMNS = ["month", "day", "hour", "day_of_week", "time_period", "season",
                    "pct_is_weekend", "pct_is_rush_hour"]
WEATHER_WINDOW_MEASURES = ["avg_temp", "avg_visibility", "avg_clouds", "max_rain", "max_snow"]
WEATHER_WINDOW_LABELS = ["last_weather", "last_weather_description", "municipality"]
TRAFFIC_WINDOW_MEASURES = ["avg_speed", "avg_flow_speed", "avg_travel_time", "avg_flow_travel_time",
                           "avg_speed_diff", "had_closure"]
WEATHER_WINDOW_COLUMNS = (["window_start", "window_end", *POINT, *WEATHER_WINDOW_MEASURES,
                           *WEATHER_WINDOW_LABELS, *CALENDAR_COLUMNS])
TRAFFIC_WINDOW_COLUMNS = (["window_start", "window_end", *POINT, *TRAFFIC_WINDOW_MEASURES,
                           *CALENDAR_COLUMNS])


def with_lateness(readings: DataFrame, delay: str = "10 minutes", column: str = "event_time") -> DataFrame:
    """Event-time watermark: rows for windows already closed by ``delay`` are dropped."""
    return readings.withWatermark(column, delay)


def _timed(readings: DataFrame) -> DataFrame:
    """Readings without an event time are grouped under a null window and dropped
    after the aggregation (see :func:`_closed`).  Filtering them first would let
    the optimizer push that filter beneath the JSON decoding and parse twice.
    In a stream the null-window groups stay in state, one per point at most."""
    return readings


def _closed(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("window").isNotNull())


def _finish(agg: DataFrame, columns: list[str], zone: str, keep_window: bool = False) -> DataFrame:
    agg = _closed(agg)
    flat = agg.withColumns({"window_start": F.col("window.start"), "window_end": F.col("window.end")})
    out = flat.withColumns(local_calendar(F.col("window_start"), zone))
    # Streams keep the event-time ``window`` struct: it carries the watermark, so
    # a later stream-stream join on it can evict its state.
    return out.select(*(["window"] if keep_window else []), *columns)


def weather_windows(readings: DataFrame, size: str = "1 minute", slide: str | None = None,
                    zone: str = LOCAL_ZONE, keep_window: bool = False) -> DataFrame:
    """Per point and window: mean temperature, visibility and clouds, maximum rain and
    snow, a reading's labels (lower-cased) and site name, then local calendar columns."""
    timed = _timed(readings)
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    agg = timed.groupBy(win.alias("window"), *POINT).agg(
        exact_avg(F.col("temp")).alias("avg_temp"),
        F.avg("visibility").alias("avg_visibility"),
        F.avg("clouds").alias("avg_clouds"),
        F.max("rain").alias("max_rain"),
        F.max("snow").alias("max_snow"),
        F.min(F.lower("weather")).alias("last_weather"),
        F.min(F.lower("weather_description")).alias("last_weather_description"),
        F.min("name").alias("municipality"),
    )
    return _finish(agg, WEATHER_WINDOW_COLUMNS, zone, keep_window)


def _traffic_aggs() -> list:
    return [
        F.avg("current_speed").alias("avg_speed"),
        F.avg("free_flow_speed").alias("avg_flow_speed"),
        F.avg("current_travel_time").alias("avg_travel_time"),
        F.avg("free_flow_travel_time").alias("avg_flow_travel_time"),
        F.avg("speed_diff").alias("avg_speed_diff"),
    ]


def traffic_windows(readings: DataFrame, size: str = "1 minute", zone: str = LOCAL_ZONE,
                    keep_window: bool = False) -> DataFrame:
    """Per point and window: mean speeds, travel times and speed difference, whether any
    reading reported a closure (1.0 / 0.0), then local calendar columns."""
    timed = _timed(readings)
    agg = timed.groupBy(F.window("event_time", size).alias("window"), *POINT).agg(
        *_traffic_aggs(),
        F.max(F.col("road_closure").cast("double")).alias("had_closure"),
    )
    return _finish(agg, TRAFFIC_WINDOW_COLUMNS, zone, keep_window)


def sliding_traffic_windows(readings: DataFrame, size: str = "10 minutes",
                            slide: str = "1 minute") -> DataFrame:
    """Traffic means over overlapping windows of ``size`` starting every ``slide``."""
    timed = _timed(readings)
    agg = timed.groupBy(F.window("event_time", size, slide).alias("window"), *POINT).agg(
        *_traffic_aggs(), F.count(F.lit(1)).alias("readings"))
    return _closed(agg).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *POINT, "avg_speed", "avg_flow_speed", "avg_travel_time", "avg_flow_travel_time",
                      "avg_speed_diff", "readings")


def join_windows(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Weather and traffic windows of the same point and minute, one copy of the calendar.

    Batch inputs join on the window start and point.  Streams that kept the
    event-time ``window`` struct join on it instead, so the join state of both
    sides is evicted once the watermark passes.
    """
    on_struct = "window" in weather.columns and "window" in traffic.columns
    keys = ["window" if on_struct else "window_start", *POINT]
    t = traffic.select(*keys, *TRAFFIC_WINDOW_MEASURES)
    joined = weather.join(t, on=keys, how="inner")
    return joined.select(*WEATHER_WINDOW_COLUMNS, *TRAFFIC_WINDOW_MEASURES)
