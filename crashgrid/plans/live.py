"""Live jobs run over the stored topics: streamed windows, joins, scoring and serving records.

Each job runs its streaming plan over all messages there are, into a folder
holding its sink and checkpoint, and returns what the stream stored.  Two
arguments serve jobs that go on:

- ``run`` names a run.  Called again under that name, the job resumes after the
  last message it read and returns all that it stored so far.  Windows then
  close as time passes; only an unnamed run takes the feeds to be at their end
  and closes all of them.
- ``servers`` are the brokers of a Kafka cluster to subscribe to, instead of
  reading topic files from ``src`` (needs the Kafka connector).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml import features as fx
from ..operators import cells as cells_op
from ..operators import profile, windows
from ..operators.live import complete_live
from ..session import materialize, run_path
from ..sources import feeds as feeds_source
from ..streaming import alerts, jobs, store
from . import cells, feeds, models


SCORED_COLUMNS = ["window_start", "lat_bin", "lon_bin", "municipality", "time_period", *cells_op.WEATHER_MEASURES, *cells_op.WEATHER_LABELS,
                  *cells_op.TRAFFIC_MEASURES, "predicted_level", "prob_low", "prob_moderate", "prob_high"]


def _stored_windows(spark: SparkSession, src: str, feed: str, run: str | None, servers: str | None) -> DataFrame:
    folder = run_path(spark, src, f"{feed}_minute_windows", run)
    return _upserted(spark, jobs.window_stream(spark, jobs.Feed(src, servers), feed), folder)


def _upserted(spark: SparkSession, stream: DataFrame, folder: str, state_partitions: int | None = None) -> DataFrame:
    """Run a stream of windows over all messages there are and read the newest version of every window."""
    store.run_to_end(store.start_upsert(stream, f"{folder}/store", f"{folder}/checkpoint", key=jobs.WINDOW_KEY,
                                        state_partitions=state_partitions))
    latest = store.read_latest(spark, f"{folder}/store", jobs.WINDOW_KEY, partitions=state_partitions)
    return spark.createDataFrame([], stream.schema) if latest is None else latest.select(*stream.columns)


def weather_minute_windows(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Minute weather windows, streamed with a 10-minute watermark into a stored window table."""
    return _stored_windows(spark, src, "weather", run, servers).select(*windows.WEATHER_WINDOW_COLUMNS)


def traffic_minute_windows(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Minute traffic windows, streamed with a 10-minute watermark into a stored window table."""
    return _stored_windows(spark, src, "traffic", run, servers).select(*windows.TRAFFIC_WINDOW_COLUMNS)


def sliding_traffic_windows(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Ten-minute traffic windows sliding by one minute, streamed into a stored table."""
    feed = jobs.Feed(src, servers)
    width = jobs.partitions_for(spark, feed, "traffic")
    stream = jobs.sliding_window_stream(spark, feed, width)
    return _upserted(spark, stream, run_path(spark, src, "sliding_traffic_windows", run), width)


def _decoded_stream(spark: SparkSession, src: str, feed: str, run: str | None, servers: str | None) -> DataFrame:
    decode = feeds_source.decode_weather if feed == "weather" else feeds_source.decode_traffic
    return _appended(spark, decode(jobs.Feed(src, servers).messages(spark, feed)),
                     run_path(spark, src, f"{feed}_message_decode", run))


def _appended(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Run an append-only stream over all messages there are and read what it wrote."""
    store.run_to_end(store.start_append(stream, f"{folder}/rows", f"{folder}/checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{folder}/rows")


def _conditions(spark: SparkSession, src: str, folder: str, run: str | None, servers: str | None) -> DataFrame:
    """The joined condition stream; an unnamed run ends the feeds so that every window closes."""
    if run is None:
        feeds_source.write_end_message(spark, f"{folder}/end")
    return jobs.condition_stream(spark, jobs.Feed(src, servers, end=None if run else f"{folder}/end"))


def weather_message_decode(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Weather topic subscribed as a stream, values cast to text and decoded by the reading schema."""
    return _decoded_stream(spark, src, "weather", run, servers)


def traffic_message_decode(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Traffic topic subscribed as a stream, values cast to text and decoded by the reading schema."""
    return _decoded_stream(spark, src, "traffic", run, servers)


def weather_traffic_snapshot_join(spark: SparkSession, src: str) -> DataFrame:
    """Streaming weather windows joined per micro-batch to a stored snapshot of traffic windows.

    The snapshot is computed once from the whole traffic topic and is not
    refreshed while the stream runs; each micro-batch's updated weather windows
    are joined to it and upserted by window key.
    """
    snapshot = materialize(feeds.traffic_window_rows(spark, src))
    columns = ["window_start", "latitude", "longitude", "avg_temp", "avg_visibility", "avg_clouds", "max_rain",
               "max_snow", "last_weather", "avg_speed", "avg_flow_speed", "avg_travel_time", "avg_flow_travel_time",
               "avg_speed_diff", "had_closure", "time_period", "hour"]

    def joined(batch: DataFrame) -> DataFrame:
        return windows.join_windows(batch, snapshot).select(*columns)

    folder = run_path(spark, src, "weather_traffic_snapshot_join")
    query = store.start_upsert(jobs.window_stream(spark, jobs.Feed(src), "weather"), f"{folder}/store",
                               f"{folder}/checkpoint", prepare=joined)
    store.run_to_end(query)
    latest = store.read_latest(spark, f"{folder}/store", jobs.WINDOW_KEY)
    if latest is None:
        return joined(feeds.weather_window_rows(spark, src)).limit(0)
    return latest.select(*columns)


def raw_reading_join(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Weather and traffic readings paired per point and minute by a stream-stream join."""
    return _appended(spark, jobs.reading_pairs_stream(spark, jobs.Feed(src, servers)),
                     run_path(spark, src, "raw_reading_join", run))


def live_condition_join(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Weather and traffic window streams joined per point and minute."""
    folder = run_path(spark, src, "live_condition_join", run)
    return _appended(spark, _conditions(spark, src, folder, run, servers), folder)


def live_feature_completion(spark: SparkSession, src: str) -> DataFrame:
    """Joined live windows turned into complete model input rows."""
    return complete_live(feeds.condition_window_rows(spark, src), cells.training_feature_stats(spark, src).first())


def _scored(spark: SparkSession, src: str, folder: str, run: str | None, servers: str | None,
            features: DataFrame | None = None) -> DataFrame:
    """Joined live windows, completed and scored by the saved forest, as a stream."""
    features = cells.cell_feature_rows(spark, src) if features is None else features
    model = models.forest_model(spark, src, features)
    stats = cells.training_stats_of(features).first()
    return jobs.scored_stream(_conditions(spark, src, folder, run, servers), stats, model)


def live_hotspot_scoring(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None,
                         features: DataFrame | None = None) -> DataFrame:
    """Completed live rows scored by the saved forest as they stream in."""
    folder = run_path(spark, src, "live_hotspot_scoring", run)
    return _appended(spark, _scored(spark, src, folder, run, servers, features).select(*SCORED_COLUMNS), folder)


def _serve(spark: SparkSession, stream: DataFrame, kind: str, folder: str, mode: str = "update") -> DataFrame:
    """Run a stream over all messages there are and read the newest serving record of every key."""
    query = store.start_upsert(stream, f"{folder}/store", f"{folder}/checkpoint", mode=mode,
                               prepare=lambda batch: jobs.latest_records(batch, kind),
                               key=["key"], order=["window_start"])
    store.run_to_end(query)
    latest = store.read_latest(spark, f"{folder}/store", ["key"], order=["window_start"])
    if latest is None:
        return jobs.latest_records(spark.createDataFrame([], stream.schema), kind)
    return latest.drop(store.BATCH)


def _window_records(spark: SparkSession, src: str, feed: str, run: str | None, servers: str | None) -> DataFrame:
    """Serving records of the stored windows.

    Windows are stored under their own key and not under that of their record:
    a later reading can change a window's site name, and the record under the
    old name must go then.
    """
    stream = jobs.window_stream(spark, jobs.Feed(src, servers), feed)
    return jobs.latest_records(_upserted(spark, stream, run_path(spark, src, f"latest_{feed}_records", run)), feed)


def latest_weather_records(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """One serving record per weather key from its newest minute window."""
    return _window_records(spark, src, "weather", run, servers)


def latest_traffic_records(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """One serving record per traffic point from its newest minute window."""
    return _window_records(spark, src, "traffic", run, servers)


def latest_hotspot_records(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """One serving record per municipality and cell with the newest live risk prediction."""
    cols = ["window_start", "lat_bin", "lon_bin", "municipality", "last_weather", "last_weather_description",
            "avg_temp", "max_rain", "max_snow", "avg_speed", "avg_flow_speed", "avg_travel_time",
            "avg_flow_travel_time", "predicted_level"]
    folder = run_path(spark, src, "latest_hotspot_records", run)
    return _serve(spark, _scored(spark, src, folder, run, servers).select(*cols), "hotspot", folder, mode="append")


def high_risk_alerts(spark: SparkSession, src: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """One alert whenever a cell turns high-risk in the live predictions, with the row before it."""
    folder = run_path(spark, src, "high_risk_alerts", run)
    scored = _scored(spark, src, folder, run, servers).select(*SCORED_COLUMNS)
    store.run_to_end(store.start_batches(scored, alerts.alert_sink(folder), f"{folder}/checkpoint"))
    found = alerts.read_alerts(spark, folder)
    return alerts.turned_high(spark.createDataFrame([], scored.schema), None) if found is None else found.select(*alerts.ALERT_COLUMNS)


def training_serving_drift(spark: SparkSession, src: str) -> DataFrame:
    """For each of the 31 model inputs, how far live values lie from the training data.

    Large shifts or many unseen values mean that predictions rest on conditions
    that the model never saw.
    """
    features = cells.cell_feature_rows(spark, src)
    live_rows = materialize(complete_live(feeds.condition_window_rows(spark, src), cells.training_stats_of(features).first()))
    return profile.column_shifts(features, live_rows, fx.NUMERIC_FEATURES, fx.CATEGORICAL_FEATURES)


def live_risk_shift(spark: SparkSession, src: str) -> DataFrame:
    """Live predictions next to the historical tier of the same cell and time of day.

    ``shift`` is the live tier's rank minus the historical one (low 0, moderate
    1, high 2): positive where current conditions make a cell riskier than its
    crash history alone, null for cells without crash history.
    """
    features = cells.cell_feature_rows(spark, src)
    scored = live_hotspot_scoring(spark, src, features=features)
    history = cells.tiered_cells(spark, src, features).select(
        "lat_bin", "lon_bin", "time_period", F.col("hotspot_risk_level").alias("historical_level"))
    rank = {"low": 0, "moderate": 1, "high": 2}
    def level_rank(col):
        out = F.lit(None).cast("int")
        for name, r in rank.items():
            out = F.when(col == name, r).otherwise(out)
        return out
    joined = scored.join(history, on=["lat_bin", "lon_bin", "time_period"], how="left")
    return joined.select("window_start", "lat_bin", "lon_bin", "time_period", "municipality", "predicted_level",
                         "historical_level",
                         (level_rank(F.col("predicted_level")) - level_rank(F.col("historical_level"))).alias("shift"))
