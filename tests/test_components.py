"""Connected components and zones of cells against plain versions, on made-up links and cells."""

import random

from crashgrid.operators.components import connected_components
from crashgrid.operators.zones import merge_cells
from crashgrid.plans import cells


def plain_groups(nodes, touch):
    left, groups = set(nodes), []
    while left:
        group, edge = set(), [left.pop()]
        while edge:
            node = edge.pop()
            group.add(node)
            near = {n for n in left if touch(node, n)}
            left -= near
            edge += near
        groups.append(group)
    return groups


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(40)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(90)]
    links += [(5, 5), (None, 7), (900, 900)] + links[:5]
    pairs = {frozenset(p) for p in links if None not in p and p[0] != p[1]}
    expected = {n: min(g) for g in plain_groups({n for p in pairs for n in p}, lambda a, b: frozenset((a, b)) in pairs) for n in g}
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len(expected) and {r.node: r.component for r in rows} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_zones(spark):
    rng = random.Random(4)
    places = {(rng.choice(["day", "night", None]), rng.randint(49000, 49012), rng.randint(-123010, -122998)) for _ in range(120)}
    rows = [(y / 1000, x / 1000, t, 2, 1.5) for t, y, x in places] + [(None, -123.0, "day", 1, 1.0), (None, None, None, 1, None)]
    found = merge_cells(spark.createDataFrame(rows, "lat_bin double, lon_bin double, time_period string, total_crashes long, risk_score double"))
    groups = plain_groups(places, lambda a, b: a[0] == b[0] and abs(a[1] - b[1]) <= 1 and abs(a[2] - b[2]) <= 1)
    expected = {(y / 1000, x / 1000, t, min(g, key=lambda c: c[1:])[1] / 1000, min(g, key=lambda c: c[1:])[2] / 1000, len(g), 2 * len(g), 1.5 * len(g))
                for g in groups for t, y, x in g} | {(None, -123.0, "day", None, -123.0, 1, 1, 1.0), (None, None, None, None, None, 1, 1, None)}
    columns = ["lat_bin", "lon_bin", "time_period", "zone_lat", "zone_lon", "zone_cells", "zone_crashes", "zone_risk_score"]
    assert {tuple(r) for r in found.select(columns).collect()} == expected and found.count() == len(rows)


def test_hotspot_zones_cover_all_high_cells(spark, sample_dir):
    high = cells.hotspot_risk_tiers(spark, sample_dir).where("hotspot_risk_level = 'high'").count()
    assert cells.hotspot_zones(spark, sample_dir).count() == high > 0
