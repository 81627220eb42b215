"""Closest police rows, nearest sites and yearly tiers against plain versions, on rows made up for the test."""

import math
import random
from itertools import product

from pyspark.sql import functions as F

from crashgrid.operators import clean, link, nearest, risk
from crashgrid.plans import cells, claims

KEYS = "municipality string, year int, month string, region string, crash_configuration string, total_casualty int, pedestrian boolean, crash_severity string"


def test_closest_police_keys_equal_brute_force(spark):
    rng = random.Random(7)
    def keys(n, odd):
        return [tuple(None if rng.random() < odd else rng.choice(v) for v in (
            ["a", "b", "c"], [2019, 2020], ["may", "june"], ["north", "south"], ["rear", "side"], [0, 1, 2], [True, False], ["minor", "severe"])) for _ in range(n)]
    left, right = keys(60, .1) + [(None,) * 8, ("zz",) + (None,) * 7], keys(25, .2)

    def plain(police):
        expected = set()
        for c in set(left):
            failed = [tuple(k for k, x, y in zip(link.CLAIM_LINK_KEYS, c, p) if x is None or x != y) for p in police] or [tuple(link.CLAIM_LINK_KEYS)]
            expected |= {(c, f) for f in failed if len(f) == min(map(len, failed))}
        return expected

    for police in (right, []):
        found = link.closest_police_keys(spark.createDataFrame(left * 2, KEYS), spark.createDataFrame(police, KEYS)).collect()
        assert sorted(map(str, ((tuple(r[:8]), tuple(r.failed_keys)) for r in found))) == sorted(map(str, plain(police)))


def stored_reports(spark, tmp_path):
    """Location, factors and entity rows in files that are far smaller than the rows in memory."""
    columns = {*clean.REPORT_KEYS, *clean.FACTOR_FLAGS, *clean.ENTITY_KEYS, *link.ENTITY_EXTRAS, "municipality"}
    spark.range(50).select(*(F.lit("same").alias(c) for c in sorted(columns))).write.parquet(str(tmp_path / "reports"))
    return [spark.read.parquet(str(tmp_path / "reports")) for _ in range(3)]


def planned(rows, capsys):
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


def test_linked_reports_are_not_gathered_on_the_driver(spark, tmp_path, capsys):
    location, factors, _ = stored_reports(spark, tmp_path)
    linked = link.link_reports(location, factors)
    assert "Broadcast" not in planned(linked, capsys)
    assert linked.count() == 50 * 50


def test_linked_entities_are_not_gathered_on_the_driver(spark, tmp_path, capsys):
    linked = link.link_entities(*stored_reports(spark, tmp_path))
    assert "Broadcast" not in planned(linked, capsys)
    assert linked.count() == 1


def test_counted_links_are_not_gathered_on_the_driver(spark, tmp_path, capsys):
    counted = link.count_entity_links(*stored_reports(spark, tmp_path), ["damage_severity"])
    assert "Broadcast" not in planned(counted, capsys)
    assert [r.links for r in counted.collect()] == [1]


def test_claims_without_police_are_those_without_matches(spark, sample_dir):
    rows = claims.claims_without_police(spark, sample_dir).collect()
    unmatched = claims.claims_police_link(spark, sample_dir).where("police_matches = 0").count()
    assert len({r[:-1] for r in rows}) == unmatched > 0
    assert all(r.failed_keys for r in rows)


def test_flag_spellings_are_one_claim(spark):
    row = ("t", 2020, "s", "d", "c", "y", "m", "r", "x", "00:00-02:59", "town", 1, 1, 49.1, "z", -123.1, "y, town")
    names = ["crash_severity", "year", "_a", "day", "crash_configuration", "is_intersection_crash", "month", "region", "street", "time",
             "municipality", "total_crashes", "total_victims", "latitude", "cross_street", "longitude", "city"]
    one = spark.createDataFrame([row], names)
    three = one.withColumn("pedestrian_flag", F.explode(F.array(*map(F.lit, ("Yes", "yes", "Y")))))
    assert link.prepare_claims(three).distinct().count() == 1


def test_nearest_sites_equal_brute_force(spark):
    rng = random.Random(3)
    near = lambda n: [(round(49 + rng.random() / 5, 3), round(-123 + rng.random() / 5, 3)) for _ in range(n)]
    # A town, the poles, both sides of the date line, and ties to the north, south, east and west.
    points = near(40) + [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -179.999), (10.0, 20.0), (-49.0, 57.0)]
    sites = near(15) + [(89.0, 170.0), (-88.5, -3.0), (0.001, 179.999), (10.001, 20.0), (9.999, 20.0), (55.0, -130.0)]
    p = [(t, *x) for t, x in product(("day", "night", "none"), points)] + [(None, 1.0, 1.0), ("day", None, 1.0)]
    s = [("day", *x) for x in sites] + [("night", *x) for x in sites[3:9]] + [("day", None, 2.0)]

    def metres(a, b):
        (la, lo), (lb, lp) = (map(math.radians, x) for x in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))) + .5)

    expected = set()
    for t, *x in p:
        options = [(metres(x, y), *y) for u, *y in s if u == t and None not in (*x, *y)]
        if options:
            d, lat, lon = min(options)
            expected.add((t, *x, lat, lon, d))
    make = lambda rows: spark.createDataFrame(rows, "time_period string, lat_bin double, lon_bin double")
    found = nearest.nearest_sites(make(p * 2), make(s), "time_period").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert nearest.nearest_sites(make(p), make([]), "time_period").count() == 0


def test_cells_with_own_conditions_keep_them(spark, sample_dir):
    found = cells.nearest_site_conditions(spark, sample_dir)
    own = cells.condition_cells(spark, sample_dir)
    keys = cells.crash_cell_profile(spark, sample_dir).select("lat_bin", "lon_bin", "time_period")
    assert found.count() == keys.count() and found.select(*keys.columns).exceptAll(keys).count() == 0
    here = found.join(own.select(*keys.columns), keys.columns, "left_semi")
    assert here.where("distance_m != 0").count() == 0 and found.where("distance_m is null and lat_bin is not null").count() == 0


def test_yearly_risk_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1.0, 2.0, None, 4.0, 5.0, 6.0]), 1.0, rng.choice(["day", None]), rng.choice([2018, 2019, 2019, None]),
             rng.choice([None, 1, 2, 5]), rng.choice(["minor", "moderate", "severe", "unknown"])) for _ in range(400)]
    facts = spark.createDataFrame(rows, "lat_bin double, lon_bin double, time_period string, year int, total_crashes int, crash_severity string")
    groups = {}
    for *key, crashes, severity in rows:
        groups.setdefault(tuple(key), []).append((crashes, {"minor": 1, "moderate": 2, "severe": 3}.get(severity, 0)))
    scores = {k: (sum(c for c, _ in v if c is not None), round(sum(w for _, w in v) / len(v), 2)) for k, v in groups.items()}
    level = {}
    for year in {k[3] for k in scores}:
        values = sorted(c * w for k, (c, w) in scores.items() if k[3] == year)
        cut = [next(v for i, v in enumerate(values, 1) if i >= p * len(values) - 1e-9) for p in (.5, .8)]
        level |= {k: "high" if c * w > cut[1] else "moderate" if c * w > cut[0] else "low" for k, (c, w) in scores.items() if k[3] == year}
    found = {tuple(r[:4]): r for r in risk.yearly_risk(facts).collect()}
    assert found.keys() == scores.keys()
    for k, r in found.items():
        high = [y for (*c, y), v in level.items() if tuple(c) == k[:3] and v == "high" and y is not None]
        assert (r.total_crashes, r.hotspot_risk_level, r.first_high_year) == (scores[k][0], level[k], min(high, default=None))


def test_yearly_crashes_add_up(spark, sample_dir):
    yearly = cells.cell_risk_by_year(spark, sample_dir).groupBy("lat_bin", "lon_bin", "time_period").agg(F.sum("total_crashes").alias("total_crashes"))
    whole = cells.crash_cell_profile(spark, sample_dir).select(*yearly.columns)
    assert yearly.exceptAll(whole).count() == whole.exceptAll(yearly).count() == 0
