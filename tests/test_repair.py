"""Repaired windows, alerts, serving records and raw extracts.  All readings and rows here are made up for the test."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crashgrid.functions.dates import instant
from crashgrid.functions.numeric import exact_avg
from crashgrid.operators import repair as parts
from crashgrid.operators import windows
from crashgrid.plans import cells, feeds, live, repair
from crashgrid.sources.extracts import load_extracts, read_extract
from crashgrid.sources.schemas import MESSAGES, TABLE_SCHEMAS


def differing(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def rounded(df):
    return df.select(*(F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes))


@pytest.mark.parametrize("feed", ["weather", "traffic"])
def test_repaired_store_equals_one_without_late_messages(spark, sample_dir, tmp_path, feed):
    readings = getattr(feeds, f"{feed}_readings")(spark, sample_dir)
    late = F.pmod(F.xxhash64("offset"), F.lit(7)) == 0
    path = f"{tmp_path}/{feed}"
    repair.store_windows(readings.where(~late), feed, path)
    before = parts.merged_windows(repair.stored_parts(spark, path), feed).count()
    repair.repair_windows(readings.where(late), feed, path)
    expected = getattr(windows, f"{feed}_windows")(readings)
    once = parts.merged_windows(repair.stored_parts(spark, path), feed).drop("readings")
    assert before and differing(rounded(once), rounded(expected)) == 0
    report = parts.repair_report(repair.stored_parts(spark, path), feed)
    assert report.agg(F.sum("late_readings")).first()[0] == readings.where(late & F.col("event_time").isNotNull()).count()
    rows = report.toPandas()
    repair.repair_windows(readings.where(late), feed, path)
    again = parts.repair_report(repair.stored_parts(spark, path), feed).toPandas()
    assert sorted(map(str, rows.itertuples(index=False))) == sorted(map(str, again.itertuples(index=False)))


def test_repair_job(spark, sample_dir):
    report = repair.stored_window_repair(spark, sample_dir)
    late = feeds.late_message_audit(spark, sample_dir).groupBy("feed").count().collect()
    assert {r.feed: r["count"] for r in late} == {r.feed: r.n for r in report.groupBy("feed").agg(F.sum("late_readings").alias("n")).collect()}


def scored(spark, rows):
    return spark.createDataFrame([(t, a, 1.0, "town", "night", level, .5) for t, a, level in rows],
                                 "window_start timestamp, lat_bin double, lon_bin double, municipality string, time_period string, predicted_level string, prob_high double")


def test_record_under_an_old_site_name_goes(spark, tmp_path):
    def deliver(part, name, offset):
        value = ('{"name": "%s", "latitude": 49.1, "longitude": -123.1, "date": "2025-10-30T14:07:00+00:00", "temp": 5.0}' % name).encode()
        spark.createDataFrame([(None, value, "weather_data", 0, offset, datetime(2025, 10, 30, 14, 8), 0)], MESSAGES).write.parquet(f"{tmp_path}/weather_messages{part}.parquet")

    deliver("", "Birch", 1)
    assert [r.name for r in live.latest_weather_records(spark, str(tmp_path), run="a").collect()] == ["Birch"]
    deliver("-2", "Alder", 2)
    assert [r.name for r in live.latest_weather_records(spark, str(tmp_path), run="a").collect()] == ["Alder"]


def test_absurd_readings_do_not_stop_means(spark):
    rows = [("a", 1e25), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", None)]
    found = dict(spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_avg(F.col("x"))).collect())
    assert found == {"a": 5e24, "b": 0.15, "c": None}


def test_only_whole_instants_are_times(spark):
    texts = ["14:07", "2025", "2025-10-30", "2025-10-30T14:07:00", "2025-10-30T14:07:00+00:00", "2025-10-30T14:07Z", "2025-10-30T16:07:00.5+0200", None, "x"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(instant(F.col("t"))).collect()]
    when = datetime(2025, 10, 30, 14, 7)
    assert found == [None] * 4 + [when, when, when.replace(microsecond=500000), None, None]


def test_extracts_load_back_equal(spark, tmp_path):
    """Quotes, tabs, line breaks, null and empty text survive; text of the location extract loses leading spaces."""
    odd = [None, "", " a", 'say "hi"', "tab\there", "two\nlines\r\nand more", '"', "ü€", "-", "\\"]
    given = {}
    for name in ("police_location", "police_factors", "police_entity", "crash_claims"):
        empty = spark.createDataFrame([], TABLE_SCHEMAS[name])
        rows = [tuple({"int": i or None, "double": i / 3}.get(t, odd[(i + k) % len(odd)]) for k, (_, t) in enumerate(empty.dtypes)) for i in range(len(odd))]
        given[name] = spark.createDataFrame(rows * 2, empty.schema)
        quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        line = F.array_join(F.array(*(F.coalesce(quoted(F.col(c)) if t == "string" else F.col(c).cast("string"), F.lit("")) for c, t in empty.dtypes)), "\t")
        text = "\n".join(["\t".join(empty.columns), *(r[0] for r in given[name].select(line).collect())]) + "\n"
        (tmp_path / f"{name}.tsv").write_bytes(text.encode("utf-16-le"))
    loaded = load_extracts(spark, str(tmp_path), f"{tmp_path}/tables")
    for name, table in loaded.items():
        want = given[name]
        if name == "police_location":
            want = want.withColumns({c: F.ltrim(c) for c, t in want.dtypes if t == "string"})
        assert differing(table, want) == 0, name
