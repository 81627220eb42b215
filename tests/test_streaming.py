"""Streams over message files: lateness, restarts, and agreement with the batch form."""

import json
import os
import time
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from crashgrid.plans import cells, feeds, live


def write_topic(folder, part, readings, feed="weather"):
    """Write made-up broker messages for one micro-batch file."""
    values = [json.dumps(r).encode() for r in readings]
    n = len(values)
    table = pa.table({
        "key": pa.array([b"k"] * n, pa.binary()), "value": pa.array(values, pa.binary()),
        "topic": pa.array([feed] * n), "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array([part * 100 + i for i in range(n)], pa.int64()),
        "timestamp": pa.array([datetime.now(timezone.utc)] * n, pa.timestamp("us", tz="UTC")),
        "timestamp_type": pa.array([0] * n, pa.int32())})
    path = os.path.join(folder, f"{feed}_messages-{part:04d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + part  # distinct, increasing modification times
    os.utime(path, (stamp, stamp))


def reading(minute_second, temp):
    m, s = minute_second
    return {"name": "Alder", "latitude": 49.0, "longitude": -123.0, "weather": "Rain",
            "weather_description": "light rain", "date": f"2024-01-06T{m // 60:02d}:{m % 60:02d}:{s:02d}+00:00",
            "temp": temp, "visibility": 1000, "clouds": 50, "rain": 0.5, "snow": 0.0}


def rounded(df, digits=9):
    """Doubles rounded, since sums of doubles depend on the order rows were combined in."""
    return df.select(*[F.round(c, digits).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def assert_same(a, b):
    a, b = rounded(a), rounded(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_windows_equal_batch(spark, sample_dir):
    assert_same(live.weather_minute_windows(spark, sample_dir), feeds.weather_window_rows(spark, sample_dir))
    assert_same(live.traffic_minute_windows(spark, sample_dir), feeds.traffic_window_rows(spark, sample_dir))


def test_live_join_equals_batch_join(spark, sample_dir):
    # sf0.01 holds joined windows within the last ten minutes, which only the end message closes.
    larger = sample_dir.replace("sf0.001", "sf0.01")
    assert_same(live.live_condition_join(spark, larger), feeds.condition_window_rows(spark, larger))
    assert_same(live.live_condition_join(spark, sample_dir), feeds.condition_window_rows(spark, sample_dir))


def test_topics_stored_as_folders_of_parts(spark, sample_dir, tmp_path):
    for name in ("weather_messages", "traffic_messages"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    # Another table whose name only starts like the topic's is not part of it.
    spark.read.parquet(f"{sample_dir}/weather_messages.parquet").write.parquet(f"{tmp_path}/weather_messages_old.parquet")
    for job in (live.weather_message_decode, live.traffic_minute_windows, live.live_condition_join, live.latest_traffic_records):
        rows = job(spark, str(tmp_path)).count()
        assert rows == job(spark, sample_dir).count() > 0


def test_newest_window_wins_for_every_hotspot(spark, sample_dir):
    scored = live.live_hotspot_scoring(spark, sample_dir)
    newest = {tuple(r) for r in scored.groupBy("lat_bin", "lon_bin", "municipality").agg(F.max("window_start")).collect()}
    records = live.latest_hotspot_records(spark, sample_dir).select("value", "municipality", "window_start").collect()
    found = {(v["latitude"], v["longitude"], r.municipality, r.window_start) for r in records for v in [json.loads(r.value)]}
    assert {f[:2] + f[3:] for f in found} == {n[:2] + n[3:] for n in newest}


def test_served_tables_of_an_empty_topic_are_empty(spark, sample_dir, tmp_path):
    for name in ("weather_messages", "traffic_messages"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert live.latest_weather_records(spark, str(tmp_path)).count() == 0
    assert live.live_condition_join(spark, str(tmp_path)).count() == 0


def test_live_risk_shift_keeps_cells_without_history(spark, sample_dir):
    assert live.live_risk_shift(spark, sample_dir).count() == live.live_hotspot_scoring(spark, sample_dir).count()


def test_named_run_resumes_without_loss_or_repeats(spark, tmp_path):
    src = str(tmp_path / "topic")
    os.makedirs(src)
    write_topic(src, 0, [reading((0, 10), 1.0), reading((1, 10), 5.0)])
    assert live.weather_message_decode(spark, src, run="daily").count() == 2
    assert live.weather_minute_windows(spark, src, run="daily").count() == 2
    write_topic(src, 1, [reading((1, 20), 7.0), reading((2, 10), 9.0)])
    assert sorted(r.temp for r in live.weather_message_decode(spark, src, run="daily").collect()) == [1.0, 5.0, 7.0, 9.0]
    # The state of the 00:01 window outlives the stop: its mean covers both files.
    resumed = {r.window_start.minute: r.avg_temp for r in live.weather_minute_windows(spark, src, run="daily").collect()}
    assert resumed == {0: 1.0, 1: 6.0, 2: 9.0}


def test_broker_source_needs_the_kafka_connector(spark, sample_dir):
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        live.weather_minute_windows(spark, sample_dir, servers="localhost:9092")


def test_rollup_of_stored_windows(spark, sample_dir):
    stored = live.traffic_minute_windows(spark, sample_dir)
    assert_same(cells.traffic_cell_rollup(spark, sample_dir, stored), cells.traffic_cell_rollup(spark, sample_dir))
