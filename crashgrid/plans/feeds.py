"""Live feeds in batch form: replies, messages, decoding, minute windows, audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.numeric import exact_avg
from ..operators import scan, windows
from ..session import concurrently, materialize, table_path
from ..sources import feeds, replies, sites
from ..sources.tables import read_table

LATENESS = "10 minutes"


def weather_reply_flatten(spark: SparkSession, src: str) -> DataFrame:
    """Weather readings flattened from provider replies; snapshot written as JSON Lines."""
    out = replies.flatten_weather(read_table(spark, src, "weather_replies"))
    return _snapshot(spark, src, out, "weather_readings")


def flow_reply_flatten(spark: SparkSession, src: str) -> DataFrame:
    """Traffic readings flattened from flow replies; snapshot written as JSON Lines."""
    out = replies.flatten_traffic(read_table(spark, src, "flow_replies"))
    return _snapshot(spark, src, out, "traffic_readings")


def _snapshot(spark: SparkSession, src: str, df: DataFrame, name: str) -> DataFrame:
    path = table_path(spark, src, name)
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(df.schema).json(path)


def site_list_load(spark: SparkSession, src: str) -> DataFrame:
    return sites.load_sites(read_table(spark, src, "poll_sites"))


def weather_message_publish(spark: SparkSession, src: str) -> DataFrame:
    """Keyed weather messages from flattened readings, published to the weather topic."""
    msgs = feeds.weather_messages(replies.flatten_weather(read_table(spark, src, "weather_replies")))
    return _publish(spark, src, msgs, feeds.WEATHER_TOPIC)


def traffic_message_publish(spark: SparkSession, src: str) -> DataFrame:
    """Traffic messages under the constant key, published to the traffic topic."""
    msgs = feeds.traffic_messages(replies.flatten_traffic(read_table(spark, src, "flow_replies")))
    return _publish(spark, src, msgs, feeds.TRAFFIC_TOPIC)


def _publish(spark: SparkSession, src: str, msgs: DataFrame, topic: str) -> DataFrame:
    path = table_path(spark, src, f"topic_{topic}")
    feeds.publish(msgs, topic, fmt="json", path=path)
    return spark.read.schema("key string, value string, topic string").json(path).select("key", "value")


def weather_readings(spark: SparkSession, src: str) -> DataFrame:
    """Decoded weather readings, stored once.

    Decoding parses every message's JSON; storing the typed readings keeps
    later filters (such as the not-null keys a join infers) from being pushed
    beneath the parse and re-running it, and lets them reach a Parquet scan.
    """
    return materialize(feeds.decode_weather(feeds.read_message_table(spark, src, "weather_messages")))


def traffic_readings(spark: SparkSession, src: str) -> DataFrame:
    """Decoded traffic readings, stored once (see :func:`weather_readings`)."""
    return materialize(feeds.decode_traffic(feeds.read_message_table(spark, src, "traffic_messages")))


def weather_window_rows(spark: SparkSession, src: str) -> DataFrame:
    """Minute weather windows over the whole topic (the batch form of the stream)."""
    return windows.weather_windows(weather_readings(spark, src))


def traffic_window_rows(spark: SparkSession, src: str) -> DataFrame:
    return windows.traffic_windows(traffic_readings(spark, src))


def condition_window_rows(spark: SparkSession, src: str) -> DataFrame:
    weather, traffic = concurrently(lambda: weather_window_rows(spark, src), lambda: traffic_window_rows(spark, src))
    return windows.join_windows(weather, traffic)


def sliding_traffic_window_rows(spark: SparkSession, src: str) -> DataFrame:
    return windows.sliding_traffic_windows(traffic_readings(spark, src))


def raw_reading_join(spark: SparkSession, src: str) -> DataFrame:
    """Every weather reading paired with every traffic reading of the same point and minute."""
    # Null event times never match in the equi-join, so no filter is needed.
    w = weather_readings(spark, src).select(
        F.date_trunc("minute", "event_time").alias("event_minute"), "latitude", "longitude",
        F.col("partition").alias("weather_partition"), F.col("offset").alias("weather_offset"), "temp", "weather")
    t = traffic_readings(spark, src).select(
        F.date_trunc("minute", "event_time").alias("event_minute"), "latitude", "longitude",
        F.col("partition").alias("traffic_partition"), F.col("offset").alias("traffic_offset"),
        "current_speed", "free_flow_speed", "road_closure")
    joined = w.join(t, on=["event_minute", "latitude", "longitude"], how="inner")
    return joined.select("event_minute", "latitude", "longitude", "weather_partition", "weather_offset",
                         "traffic_partition", "traffic_offset", "temp", "weather", "current_speed",
                         "free_flow_speed", "road_closure")


def latest_condition_windows(spark: SparkSession, src: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent joined condition windows (a top-k report)."""
    rows = condition_window_rows(spark, src)
    ordered = rows.orderBy(F.desc("window_start"), F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude"))
    return ordered.limit(n).select("window_start", "latitude", "longitude", "avg_temp", "avg_speed",
                                   "avg_speed_diff", "had_closure", "time_period")


def site_poll_coverage(spark: SparkSession, src: str) -> DataFrame:
    """Per point: weather, traffic and joined window counts and the first and last window."""
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select("latitude", "longitude", "window_start", F.lit(kind).alias("kind"))
    w = weather_window_rows(spark, src)
    t = traffic_window_rows(spark, src)
    j = windows.join_windows(w, t)
    allrows = tagged(w, "w").unionByName(tagged(t, "t")).unionByName(tagged(j, "j"))
    in_sets = F.col("kind") != "j"
    return allrows.groupBy("latitude", "longitude").agg(
        F.count_if(F.col("kind") == "w").alias("weather_windows"),
        F.count_if(F.col("kind") == "t").alias("traffic_windows"),
        F.count_if(F.col("kind") == "j").alias("joined_windows"),
        F.min(F.when(in_sets, F.col("window_start"))).alias("first_window"),
        F.max(F.when(in_sets, F.col("window_start"))).alias("last_window"))


def _feed_messages(spark: SparkSession, src: str, *columns: str) -> DataFrame:
    """Listed columns of every message of both topics, stored once.

    Besides the message's own columns there are ``feed``, ``event_time``, the
    flags ``not_json`` and ``incomplete``, and ``digest``, which stands for the value.
    """
    parts = []
    carry = ["partition", "offset", "timestamp", "not_json", "digest"]
    for feed, decode in (("weather", feeds.decode_weather), ("traffic", feeds.decode_traffic)):
        msgs = feeds.read_message_table(spark, src, f"{feed}_messages").withColumns({
            "not_json": ~feeds.is_object(F.col("value")), "digest": F.unhex(F.sha2("value", 256))})
        decoded = decode(msgs, carry)
        missing = [F.col(c).isNull() for c in decoded.columns if c not in carry]
        parts.append(decoded.withColumns({"feed": F.lit(feed), "incomplete": reduce(Column.__or__, missing)}).select(*columns))
    return materialize(parts[0].unionByName(parts[1]))


def _with_watermark(messages: DataFrame) -> DataFrame:
    arrival = ["timestamp", "partition", "offset"]
    marked = scan.prior_max(messages, ["feed"], arrival, "event_time", "_max_before",
                            slices=F.date_trunc("minute", "timestamp"))
    marked = marked.withColumn("watermark", F.col("_max_before") - F.expr(f"INTERVAL {LATENESS}")).drop("_max_before")
    window_end = F.date_trunc("minute", "event_time") + F.expr("INTERVAL 1 minute")
    return marked.withColumn("late", F.coalesce(window_end <= F.col("watermark"), F.lit(False)))


def late_message_audit(spark: SparkSession, src: str) -> DataFrame:
    """Messages a 10-minute watermark would drop, given broker arrival order."""
    marked = _with_watermark(_feed_messages(spark, src, "feed", "partition", "offset", "event_time", "timestamp"))
    return marked.where("late").select("feed", "partition", "offset", "event_time", "timestamp", "watermark")


def feed_quality_report(spark: SparkSession, src: str) -> DataFrame:
    """Per feed and UTC day: unreadable, incomplete, re-sent and late messages.

    A day's re-sent messages are those with a value, less the values first seen that day.
    """
    msgs = _feed_messages(spark, src, "feed", "partition", "offset", "event_time", "timestamp",
                          "not_json", "incomplete", "digest")
    daily = _with_watermark(msgs).groupBy("feed", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("not_json").alias("not_json"),
        F.count_if("incomplete").alias("incomplete"),
        F.count("digest").alias("resent"),
        F.count_if("late").alias("late"))
    first_seen = msgs.where(F.col("digest").isNotNull()).groupBy("feed", "digest").agg(F.min("timestamp").alias("first"))
    new = first_seen.groupBy("feed", utc_day(F.col("first")).alias("day")).agg((-F.count(F.lit(1))).alias("resent"))
    counts = ["messages", "not_json", "incomplete", "resent", "late"]
    return daily.unionByName(new, allowMissingColumns=True).groupBy("feed", "day").agg(*[F.sum(c).alias(c) for c in counts])


def hourly_speed_profile(spark: SparkSession, src: str) -> DataFrame:
    """Per polling point and local hour: minute windows, mean speed, mean free-flow speed and
    their ratio (below 1 means congestion), from the traffic minute windows."""
    rows = traffic_window_rows(spark, src)
    out = rows.groupBy("latitude", "longitude", "hour").agg(
        F.count(F.lit(1)).alias("windows"),
        exact_avg(F.col("avg_speed")).alias("mean_speed"),
        exact_avg(F.col("avg_flow_speed")).alias("mean_flow_speed"))
    return out.withColumn("speed_ratio", F.try_divide(F.col("mean_speed"), F.col("mean_flow_speed")))


def feed_gap_report(spark: SparkSession, src: str) -> DataFrame:
    """Per polling point and UTC day: minutes with a weather window but no traffic window, and
    the reverse, to find pollers that fail silently.  Built from one union and two aggregations,
    without a join, so a busy point is combined inside each task."""
    def minutes(df: DataFrame, kind: str) -> DataFrame:
        return df.select("latitude", "longitude", "window_start", F.lit(kind).alias("kind"))
    both = minutes(weather_window_rows(spark, src), "w").unionByName(minutes(traffic_window_rows(spark, src), "t"))
    per_minute = both.groupBy("latitude", "longitude", "window_start").agg(
        F.max(F.col("kind") == "w").alias("has_weather"), F.max(F.col("kind") == "t").alias("has_traffic"))
    return per_minute.groupBy("latitude", "longitude", utc_day(F.col("window_start")).alias("day")).agg(
        F.count_if(F.col("has_weather") & ~F.col("has_traffic")).alias("weather_only_minutes"),
        F.count_if(F.col("has_traffic") & ~F.col("has_weather")).alias("traffic_only_minutes"),
        F.count_if(F.col("has_weather") & F.col("has_traffic")).alias("joined_minutes"))
