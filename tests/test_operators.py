"""Operators on small hand-made tables, checked against brute force where useful."""

import random

from pyspark.sql import functions as F

from crashgrid.operators import cells, clean, facts, impute, link, profile, risk
from crashgrid.plans import police
from crashgrid.sources.extracts import import_extract, read_extract
from crashgrid.sources.feeds import decode_traffic, decode_weather


def test_exclude_containing_is_case_sensitive_and_drops_null(spark):
    df = spark.createDataFrame([("UNKNOWN AREA",), ("Unknown",), (None,), ("ALDER",)], "m string")
    assert sorted(r[0] for r in impute.exclude_containing(df, "m", "UNKNOWN").collect()) == ["ALDER", "Unknown"]


def groups(spark):
    rows = [("A", 50), ("A", None), ("B", None), ("B", None), ("C", 50), ("C", 50), ("C", None)]
    return spark.createDataFrame(rows, "g string, s int")


def test_drop_sparse_groups_rules(spark):
    df = groups(spark)
    kept_all = {r[0] for r in impute.drop_sparse_groups(df, "s", "g", "all_null").collect()}
    kept_half = {r[0] for r in impute.drop_sparse_groups(df, "s", "g", "half_null").collect()}
    assert kept_all == {"A", "C"}
    assert kept_half == {"B", "C"}


def test_group_mode_ties_and_null(spark):
    rows = [("X", 30), ("X", 30), ("X", 50), ("X", 50), ("X", None), ("Y", 50), ("Y", None), ("Y", None),
            ("Z", None), ("Z", 70)]
    df = spark.createDataFrame(rows, "g string, s int")
    modes = {r["g"]: (r["mode_value"], r["mode_count"]) for r in impute.group_mode(df, "s", "g").collect()}
    assert modes == {"X": (30, 2), "Y": (None, 2), "Z": (70, 1)}
    filled = impute.impute_global_mode(impute.impute_group_mode(df, "s", "g"), ["s"])
    assert filled.where(F.col("s").isNull()).count() == 0
    assert sorted(r["s"] for r in filled.where("g = 'Y'").collect()) == [30, 30, 50]


def test_fill_values_when_all_null(spark):
    schema = ", ".join(f"{c} double" for c in cells.CONDITION_MEASURES) + ", last_weather string, last_weather_description string"
    df = spark.createDataFrame([tuple([None] * (len(cells.CONDITION_MEASURES) + 2))], schema)
    row = cells.condition_fill_values(df).first()
    assert row["_fill_avg_temp"] is None and row["_fill_last_weather"] is None


def test_rollups_average_maxima_and_sum_closures(spark):
    rows = [(49.0, -123.0, 10, 1.0, 1.0), (49.0, -123.0, 11, 3.0, 1.0)]
    w = spark.createDataFrame(rows, "latitude double, longitude double, hour int, max_rain double, had_closure double")
    w = w.withColumns({c: F.lit(None).cast("double") for c in ["avg_temp", "avg_visibility", "avg_clouds", "max_snow"]})
    w = w.withColumns({"last_weather": F.lit("rain"), "last_weather_description": F.lit(None).cast("string")})
    assert cells.rollup_weather(w).first()["max_rain"] == 2.0
    t = w.withColumns({c: F.lit(1.0) for c in ["avg_speed", "avg_flow_speed", "avg_travel_time", "avg_flow_travel_time"]})
    assert cells.rollup_traffic(t).first()["had_closure"] == 2.0


def test_exact_cutoffs_and_tiers(spark):
    scores = spark.createDataFrame([(float(i),) for i in range(1, 11)] + [(None,)], "risk_score double")
    cut = risk.exact_cutoffs(scores).first()
    assert (cut["q50"], cut["q80"], cut["scored_cells"]) == (5.0, 8.0, 10)
    tiers = risk.label_tiers(scores, risk.exact_cutoffs(scores)).groupBy("hotspot_risk_level").count().collect()
    assert {r[0]: r[1] for r in tiers} == {"low": 6, "moderate": 3, "high": 2}


def test_exact_cutoffs_match_brute_force(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 40)) for _ in range(997)]
    df = spark.createDataFrame([(v,) for v in values], "risk_score double")
    got = risk.exact_cutoffs(df).first()
    ordered = sorted(values)
    for p, name in ((0.5, "q50"), (0.8, "q80")):
        expect = next(s for s in ordered if sum(1 for v in ordered if v <= s) >= p * len(ordered))
        assert got[name] == expect


def test_approx_cutoffs_within_rank_error(spark):
    rng = random.Random(3)
    values = [rng.random() for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "risk_score double")
    got = risk.approx_cutoffs(df).first()
    n = len(values)
    for p, name in ((0.5, "q50"), (0.8, "q80")):
        s = got[name]
        below = sum(1 for v in values if v < s)
        upto = sum(1 for v in values if v <= s)
        assert below <= (p + 0.01) * n and upto >= (p - 0.01) * n


def test_correlations_constant_and_sparse(spark):
    rows = [(1, 5, None), (2, 5, 3), (3, 5, 4), (None, 5, 5)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = {(r["column_a"], r["column_b"]): (r["correlation"], r["pairs"])
           for r in profile.correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (None, 3)
    assert abs(got[("a", "c")][0] - 1.0) < 1e-12 and got[("a", "c")][1] == 2
    assert abs(got[("c", "c")][0] - 1.0) < 1e-12


def test_decode_strict_types(spark):
    # Made-up feed messages: a mistyped field, a non-JSON payload, an empty object in a string field.
    msgs = [b'{"latitude": 49.1234, "longitude": -123.0, "current_speed": "N/A", "free_flow_speed": 60, '
            b'"current_travel_time": 10.5, "free_flow_travel_time": 9, "confidence": 1, "road_closure": false, '
            b'"date": "2025-10-30T14:07:00+00:00"}',
            b'<html>503</html>',
            b'{"name": {}, "temp": "No temperature available", "visibility": 7000, "clouds": 20.5, "rain": 1}']
    df = spark.createDataFrame([(m, 0, i) for i, m in enumerate(msgs)], "value binary, partition int, offset bigint")
    t = decode_traffic(df).orderBy("offset").collect()
    assert t[0]["current_speed"] is None and t[0]["free_flow_speed"] == 60 and t[0]["current_travel_time"] is None
    assert t[0]["confidence"] == 1.0 and t[0]["road_closure"] is False and t[0]["latitude"] == 49.123
    assert all(t[1][c] is None for c in t[1].asDict() if c not in ("partition", "offset"))
    w = decode_weather(df).orderBy("offset").collect()
    assert w[2]["name"] is None and w[2]["temp"] is None and w[2]["visibility"] == 7000
    assert w[2]["clouds"] is None and w[2]["rain"] == 1.0


def test_utf16_extract_round_trip(spark, tmp_path):
    # A made-up two-row extract in little-endian UTF-16 with a byte-order mark and CRLF line ends.
    content = "Municipality\tYear\nSaint-Étienne\t2019\nALDER\t2020\n".replace("\n", "\r\n")
    path = tmp_path / "extract.tsv"
    path.write_bytes(b"\xff\xfe" + content.encode("utf-16-le"))
    df = read_extract(spark, str(path), "municipality string, year int")
    assert [tuple(r) for r in df.collect()] == [("Saint-Étienne", 2019), ("ALDER", 2020)]


def test_exact_cutoffs_of_many_distinct_scores(spark):
    rng = random.Random(5)
    for scores in ([rng.randint(0, 400) / 4 for _ in range(30_000)], [rng.gauss(0, 9) for _ in range(30_000)], [2.5], [None, 1.0, 1.0]):
        df = spark.createDataFrame([(s,) for s in scores], "risk_score double").repartition(5)
        known = sorted(s for s in scores if s is not None)
        want = tuple(known[-(-len(known) * percent // 100) - 1] for percent in (50, 80))
        assert tuple(risk.exact_cutoffs(df).first()) == (*want, len(known))
    assert tuple(risk.exact_cutoffs(spark.createDataFrame([(None,)], "risk_score double")).first()) == (None, None, 0)


def test_narrow_links_equal_plain_joins(spark, sample_dir):
    wanted = [*link.POLICE_LINK_SOURCES, *facts.POLICE_COLUMNS]
    entity = clean.clean_entity(spark.read.parquet(f"{sample_dir}/police_entity.parquet"))
    plain = police.police_report_link(spark, sample_dir).join(entity, on=clean.ENTITY_KEYS).select(*wanted).distinct()
    narrow = police.entity_links(spark, sample_dir, wanted)
    assert narrow.count() == plain.count() > 0
    assert narrow.exceptAll(plain).count() == 0


def test_jobs_start_from_raw_extracts(spark, sample_dir, tmp_path):
    # An empty field of an extract is a missing value.
    table = spark.read.parquet(f"{sample_dir}/police_location.parquet").replace("", None)
    table.write.parquet(f"{tmp_path}/tables/police_location.parquet")
    headers = {c: "Town" if c == "municipality" else c.replace("_", " ").title() for c in reversed(table.columns)}
    raw = table.select(*[F.col(c).alias(h) for c, h in headers.items()])
    raw.coalesce(1).write.options(sep="\t", header=True, encoding="UTF-16LE", lineSep="\r\n").csv(f"{tmp_path}/raw")
    imported = import_extract(spark, f"{tmp_path}/raw", "police_location", str(tmp_path), {"Town": "municipality"})
    assert imported.dtypes == table.dtypes
    got, want = police.police_location_clean(spark, str(tmp_path)), police.police_location_clean(spark, f"{tmp_path}/tables")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
