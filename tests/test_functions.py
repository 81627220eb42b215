"""Column helpers on small hand-made rows, including odd values."""

from datetime import datetime

from pyspark.sql import functions as F

from crashgrid.functions import dates, severity, text
from crashgrid.functions.geo import geo_bin


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_first_int(spark):
    df = one_col(spark, ["Posted 50 Km/H", "30 to 50", "Unknown", None, "", "99999999999 km"])
    got = [r[0] for r in df.select(text.first_int(F.col("v"))).collect()]
    assert got == [50, 30, None, None, None, None]


def test_strip_non_ascii_keeps_blanks_and_case(spark):
    df = one_col(spark, ["ONE WAY �", "TWO‑WAY ", "Two Way", None])
    got = [r[0] for r in df.select(text.strip_non_ascii(F.col("v"))).collect()]
    assert got == ["ONE WAY ", "TWOWAY ", "Two Way", None]


def test_address_skips_nulls(spark):
    df = spark.createDataFrame([("Cedar Rd", "Fenwick"), ("Cedar Rd", None), (None, None)], "s string, m string")
    got = [r[0] for r in df.select(text.address(F.col("s"), F.col("m"))).collect()]
    assert got == ["Cedar Rd, Fenwick", "Cedar Rd", ""]


def test_as_boolean(spark):
    df = one_col(spark, ["Yes", "no", "TRUE", "0", "maybe", None])
    got = [r[0] for r in df.select(text.as_boolean(F.col("v"))).collect()]
    assert got == [True, False, True, False, None, None]


def test_shortest_double_text(spark):
    df = one_col(spark, [49.179, -122.95, 49.0, 0.0001, None], "double")
    got = [r[0] for r in df.select(text.shortest_double_text(F.col("v"))).collect()]
    assert got == ["49.179", "-122.95", "49.0", "0.0001", None]


def test_calendar_names(spark):
    df = spark.createDataFrame([("monday", "january"), ("sunday", "december"), ("Monday", "foo"), (None, None)],
                               "d string, m string")
    got = df.select(dates.weekday_number(F.col("d")), dates.month_number(F.col("m"))).collect()
    assert [tuple(r) for r in got] == [(0, 1), (6, 12), (None, None), (None, None)]


def test_periods_and_rush(spark):
    bands = one_col(spark, ["06:00-08:59", "09:00-11:59", "24:00-26:59", None])
    got = [tuple(r) for r in bands.select(dates.period_from_band(F.col("v")), dates.rush_from_band(F.col("v"))).collect()]
    assert got == [("morning", 1), ("morning", 0), (None, 0), (None, 0)]
    hours = one_col(spark, [6, 9, 16, 18, 19, 23, None], "int")
    got = [tuple(r) for r in hours.select(dates.period_from_hour(F.col("v")), dates.rush_from_hour(F.col("v"))).collect()]
    assert got == [("morning", 0), ("morning", 1), ("afternoon", 1), ("evening", 1), ("evening", 0),
                   ("evening", 0), ("night", 0)]


def test_season(spark):
    df = one_col(spark, [3, 6, 9, 12, 1, 13, None], "int")
    got = [r[0] for r in df.select(dates.season(F.col("v"))).collect()]
    assert got == ["spring", "summer", "autumn", "winter", "winter", None, None]


def test_local_calendar_across_daylight_saving_end(spark):
    # 08:30Z and 09:30Z on 2024-11-03 are both 01:30 local time in Los Angeles.
    df = spark.createDataFrame([(datetime(2024, 11, 3, 8, 30),), (datetime(2024, 11, 3, 9, 30),)], "ts timestamp")
    cal = dates.local_calendar(F.col("ts"))
    got = df.select(cal["hour"], cal["day_of_week"], cal["time_period"]).collect()
    assert [tuple(r) for r in got] == [(1, 1, "night"), (1, 1, "night")]


def test_utc_minute_text(spark):
    df = spark.createDataFrame([(datetime(2025, 10, 30, 14, 7, 59),)], "ts timestamp")
    assert df.select(dates.utc_minute_text(F.col("ts"))).first()[0] == "2025-10-30T14:07:00+00:00"


def test_severity_rules(spark):
    rows = [(0, 1, "minor", 3), (1, 2, "moderate", 2), (2, 1, "minor", 2), (2, 2, "minor", 2),
            (None, 2, "minor", 2), (4, 1, None, 1), (None, None, "severe", None)]
    df = spark.createDataFrame(rows, "c int, k int, d string, v int")
    got = [r[0] for r in df.select(severity.crash_severity(F.col("c"), F.col("k"), F.col("d"), F.col("v"))).collect()]
    assert got == ["severe", "minor", "minor", "moderate", "unknown", "severe", "severe"]


def test_severity_weight(spark):
    df = one_col(spark, ["minor", "moderate", "severe", "unknown", None])
    assert [r[0] for r in df.select(severity.severity_weight(F.col("v"))).collect()] == [1, 2, 3, 0, 0]


def test_geo_bin_rounds_half_away_from_zero(spark):
    df = one_col(spark, [49.1795, -122.9505, 1.0005, None], "double")
    assert [r[0] for r in df.select(geo_bin(F.col("v"))).collect()] == [49.18, -122.951, 1.001, None]


def test_standardize_names_and_lenient_casts(spark):
    from crashgrid.operators.clean import cast_columns, standardize_names
    df = spark.createDataFrame([("2019", "x", "Yes")], ["Date Of Loss Year", "Municipality Name (ifnull)", "Flag"])
    named = standardize_names(df, {"Date Of Loss Year": "year", "Not There": "ignored"})
    assert named.columns == ["year", "municipality_name_ifnull", "flag"]
    cast = cast_columns(named, {"year": "int", "flag": "boolean", "missing": "int"}).first()
    assert cast["year"] == 2019 and cast["flag"] is True
    bad = cast_columns(spark.createDataFrame([("abc",)], ["year"]), {"year": "int"}).first()
    assert bad["year"] is None


def test_flags(spark):
    from crashgrid.functions.text import flag_if_equal
    df = spark.createDataFrame([("Yes", "yes"), ("yes", None), ("Yes", "yes")], "a string, b string")
    out = df.select(flag_if_equal(F.col("a"), "Yes").alias("a"), flag_if_equal(F.col("b"), "yes").alias("b")).collect()
    assert [(r["a"], r["b"]) for r in out] == [(1, 1), (0, 0), (1, 1)]


def test_site_csv_with_quoted_commas(spark, tmp_path):
    from crashgrid.sources.sites import load_sites, read_site_csv
    # A made-up two-site export; the first address holds a comma inside quotes.
    path = tmp_path / "sites.csv"
    path.write_text('addressString,fullAddress,score,precision,faults,X,Y,Notes\n'
                    '"1 Main St, Alder","1 Main St, Alder, Harbour",90,BLOCK,,-122.95,49.179,\n'
                    '2 Side Rd,"2 Side Rd, Elder",80,ADDRESS,,,,no pin\n')
    rows = load_sites(read_site_csv(spark, str(path))).collect()
    assert [(r["city"], r["latitude"], r["longitude"], r["point"]) for r in rows] == [
        ("1 Main St, Alder, Harbour", 49.179, -122.95, "49.179,-122.95")]


def test_round_exact(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from crashgrid.functions.numeric import round_exact
    rng = random.Random(1)
    values = [0.285, 1.005, 0.125, -0.125, 0.5, 1.5, 2.5, -2.5, 0.0, 1234567.895, 2.675, 49.0625] + [rng.randint(0, 10**6) / 1000 for _ in range(3000)]
    for digits in (0, 1, 2, 3):
        rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_exact(F.col("v"), digits).alias("r")).collect()
        for row in rows:
            assert row.r == float(Decimal(row.v).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)), (row.v, digits)
    assert spark.range(1).select(round_exact(F.lit(None).cast("double"), 2)).first()[0] is None
