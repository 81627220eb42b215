"""Hard negatives against a plain search over all pairs, on vectors made up for the test."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashgrid.llm import negatives


def plain_negatives(rows, is_anchor, positives=5, count=3, low=50, high=95, scale=256):
    usable = [(i, lab, [math.floor(x * scale) for x in v]) for i, v, lab in rows
              if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for a, lab, v in usable:
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == lab) for i, other, w in usable if i != a)
            for s, p, _ in [r for r in scored if r[2]][:positives]:
                hard = [(i, -t) for t, i, same in scored if not same and low * -s <= 100 * -t <= high * -s][:count]
                result += [(a, p, k, i, -s, t) for k, (i, t) in enumerate(hard, 1)]
    return sorted(result)


def test_curve_visits_neighbours():
    # Consecutive cells of a Hilbert curve differ by one step along one axis.
    for bits, axes in ((2, 2), (3, 2), (2, 3), (1, 5)):
        cells = np.array([*product(range(1 << bits), repeat=axes)])
        order = np.argsort(np.array(negatives.hilbert_keys(cells, bits), object), kind="stable")
        assert all(np.abs(a - b).sum() == 1 for a, b in pairwise(cells[order].astype(int)))


@pytest.mark.parametrize("block", [16, 2048])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "PACK_ROWS", 8)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, .4) for c in centres[i % 4]], rng.choice([i % 4, i % 4, 1])) for i in range(300)]
    # Ties, opposite vectors, and rows that take no part.
    rows += [(300 + i, rows[3][1], i % 3) for i in range(40)] + [(340, [-x for x in rows[0][1]], 0), (341, [0.0] * 6, 2)]
    rows += [(400, None, 1), (410, rows[0][1], None), (420, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (430, [math.nan] * 6, 1), (440, [math.inf] * 6, 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("own"))
    found = negatives.mine_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
