"""Forecasts, drift and intersection ranks.  Rows built here are made up for the test."""

import math
import random

from pyspark.sql import functions as F

from crashgrid.ml import features as fx
from crashgrid.operators import profile
from crashgrid.plans import cells, claims, live, models


def test_inputs_of_a_year_know_nothing_of_it(spark, sample_dir):
    facts, conditions = claims.crash_fact_rows(spark, sample_dir), cells.condition_cells(spark, sample_dir)
    year = facts.agg(F.max("year")).first()[0]
    changed = facts.withColumns({c: F.when(F.col("year") >= year, F.lit(v)).otherwise(F.col(c)).cast(facts.schema[c].dataType)
                                 for c, v in {"total_crashes": 99, "crash_severity": "severe", "latitude": 1.0}.items()})
    a, b = (models.year_inputs(f, conditions, year) for f in (facts, changed))
    assert a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_forecast_laws(spark, sample_dir):
    rows = models.next_year_risk_forecast(spark, sample_dir).collect()
    years = sorted({r.target_year for r in rows})
    assert len(years) == 2 and years[1] == years[0] + 1
    for r in rows:
        probs = [r.prob_low, r.prob_moderate, r.prob_high]
        assert math.isclose(sum(probs), 1, abs_tol=1e-9) and max(probs) == probs[fx.LEVELS.index(r.predicted_level)]
        assert (r.actual_level is None) == (r.target_year == years[1])


def test_drift_has_a_row_for_every_input(spark, sample_dir):
    rows = {r.feature: r for r in live.training_serving_drift(spark, sample_dir).collect()}
    assert set(rows) == {*fx.NUMERIC_FEATURES, *fx.CATEGORICAL_FEATURES} and len(rows) == 31
    for c in ("avg_speed_limit", "pct_drug_involved"):  # live rows take these from the training means
        assert not rows[c].shift


def test_column_shifts(spark):
    training = spark.createDataFrame([(1.0, 5.0, None, "a"), (3.0, 5.0, None, "b"), (None, None, None, None)], "x double, same double, none double, k string")
    seen = spark.createDataFrame([(4.0, 6.0, 1.0, "a"), (4.0, 6.0, 1.0, "A"), (4.0, 6.0, 1.0, None), (4.0, 6.0, 1.0, "c")], training.schema)
    found = {r.feature: tuple(r)[1:] for r in profile.column_shifts(training, seen, ["x", "same", "none"], ["k"]).collect()}
    assert found == {"x": (2.0, 4.0, round(2 / math.sqrt(2), 3), None), "same": (5.0, 6.0, None, None), "none": (None, 1.0, None, None), "k": (None, None, None, .5)}
    assert profile.column_shifts(training, seen.limit(0), ["x"], ["k"]).where("shift is null and unseen_share is null").count() == 2


def test_shared_ranks_equal_plain_ranks(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 3, 7])) for i in range(80)]
    found = profile.shared_ranks(spark.createDataFrame(rows, "id int, g string, v int"), "g", "v", "place").collect()
    assert len(found) == 80
    for r in found:
        assert r.place == 1 + sum(g == r.g and v is not None and (r.v is None or v > r.v) for _, g, v in rows)


def test_swapped_streets_change_nothing(spark, sample_dir, monkeypatch):
    before = models.intersection_risk_check(spark, sample_dir)
    plain = claims.clean_claim_rows
    names = {"street": "cross_street", "cross_street": "street"}
    monkeypatch.setattr(claims, "clean_claim_rows", lambda *a: plain(*a).select(*(F.col(names.get(c, c)).alias(c) for c in plain(*a).columns)))
    after = models.intersection_risk_check(spark, sample_dir)
    assert before.count() > 0 and before.exceptAll(after).count() == after.exceptAll(before).count() == 0
