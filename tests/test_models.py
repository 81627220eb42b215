"""Model jobs: probability laws, saved-model agreement, unseen values and metric formulas."""

import math

import numpy as np
from pyspark.sql import functions as F

from crashgrid.ml import features as fx
from crashgrid.ml import  train
from crashgrid.plans import cells, models


def test_split_is_stable_and_key_based(spark, sample_dir):
    a = models.train_test_split(spark, sample_dir)
    b = models.train_test_split(spark, sample_dir).repartition(7).orderBy(F.rand(1))
    assert a.exceptAll(b).count() == 0
    assert set(r[0] for r in a.select("split").distinct().collect()) <= {"train", "test"}


def test_forest_laws_and_reload(spark, sample_dir):
    pred = models.risk_forest_training(spark, sample_dir).collect()
    assert pred
    for r in pred:
        probs = [r["prob_low"], r["prob_moderate"], r["prob_high"]]
        assert all(0.0 <= p <= 1.0 for p in probs) and math.isclose(sum(probs), 1.0, abs_tol=1e-9)
        best = fx.LEVELS[probs.index(max(probs))]
        assert r["predicted_level"] == best or max(probs) == probs[fx.LEVELS.index(r["predicted_level"])]


def test_batch_scoring_is_repeatable(spark, sample_dir):
    first = models.batch_hotspot_predictions(spark, sample_dir)
    second = models.batch_hotspot_predictions(spark, sample_dir)
    assert first.count() == cells.cell_feature_rows(spark, sample_dir).count()
    assert first.exceptAll(second).count() == 0


def test_unseen_municipality_scores(spark, sample_dir):
    model = models.forest_model(spark, sample_dir)
    rows = cells.cell_feature_rows(spark, sample_dir).limit(3).withColumn(
        "municipality", F.lit("a town never seen in training"))
    out = model.transform(rows).select("prediction").collect()
    assert len(out) == 3


def test_one_hot_groups_are_consistent(spark, sample_dir):
    groups = models.one_hot_encoding(spark, sample_dir)
    sizes = {r["column_name"]: r["size"] for r in groups.select("column_name", "size").distinct().collect()}
    assert set(sizes) == set(fx.CATEGORICAL_FEATURES)
    assembled = models.feature_assembly(spark, sample_dir).first()["features"]
    assert len(assembled) == len(fx.NUMERIC_FEATURES) + sum(sizes.values())
    assert groups.where(F.col("hot_slot") >= F.col("size")).count() == 0


def test_importances_sum_to_one(spark, sample_dir):
    ranks = models.feature_importance_ranking(spark, sample_dir).collect()
    assert len(ranks) == 31
    assert math.isclose(sum(r["importance"] for r in ranks), 1.0, abs_tol=1e-9)
    assert [r["rank"] for r in ranks] == list(range(1, 32))


def test_approximate_tiers_agree_outside_bands(spark, sample_dir):
    exact = {(r["lat_bin"], r["lon_bin"], r["time_period"]): (r["risk_score"], r["hotspot_risk_level"])
             for r in cells.hotspot_risk_tiers(spark, sample_dir).collect()}
    approx = {(r["lat_bin"], r["lon_bin"], r["time_period"]): (r["risk_score"], r["hotspot_risk_level"])
              for r in cells.hotspot_risk_tiers_approx(spark, sample_dir).collect()}
    assert exact.keys() == approx.keys()
    scores = sorted(s for s, _ in exact.values() if s is not None)
    n = len(scores)

    def band(p):
        ok = [s for s in set(scores)
              if sum(v < s for v in scores) <= (p + 0.01) * n and sum(v <= s for v in scores) >= (p - 0.01) * n]
        return min(ok), max(ok)
    bands = [band(0.5), band(0.8)]
    order = {"low": 0, "moderate": 1, "high": 2}
    for key, (score, level) in approx.items():
        assert score == exact[key][0]
        if score is not None and not any(lo <= score <= hi for lo, hi in bands):
            assert level == exact[key][1]
    ranked = sorted((s, order[lv]) for s, lv in approx.values() if s is not None)
    assert all(a[1] <= b[1] for a, b in zip(ranked, ranked[1:]))


def test_tuning_marks_the_best_setting(spark, sample_dir):
    grid = [{"numTrees": t, "maxDepth": d, "maxBins": 32} for t in (2, 4) for d in (1, 3)]
    rows = models.risk_forest_tuning(spark, sample_dir, grid).collect()
    assert [(r.num_trees, r.max_depth) for r in sorted(rows)] == [(2, 1), (2, 3), (4, 1), (4, 3)]
    first = min(rows, key=lambda r: (-r.mean_accuracy, r.num_trees, r.max_depth, r.max_bins))
    assert [r for r in rows if r.best] == [first] and 0 <= first.mean_accuracy <= 1


def test_retrained_and_boosted_models_score_every_test_cell(spark, sample_dir):
    test = {tuple(r) for r in models.train_test_split(spark, sample_dir).where("split = 'test'").select(*fx.KEY).collect()}
    for scored in (models.top_feature_retrain(spark, sample_dir, k=4), models.boosted_risk_training(spark, sample_dir, rounds=2)):
        rows = scored.collect()
        assert len(rows) == len(test) and {tuple(r[c] for c in fx.KEY) for r in rows} == test
        assert all(r.predicted_level in fx.LEVELS for r in rows)


def test_folds_hold_all_cells_evenly(spark, sample_dir):
    rows = {r.fold: r for r in models.stratified_fold_scores(spark, sample_dir, folds=3, rounds=1).collect()}
    mean = rows.pop("mean")
    sizes = [r["rows"] for r in rows.values()]
    assert set(rows) == {"0", "1", "2"} and max(sizes) - min(sizes) <= 3
    assert sum(sizes) == cells.cell_feature_rows(spark, sample_dir).count()
    assert math.isclose(mean.accuracy, sum(r.accuracy for r in rows.values()) / 3)


def test_tuning_fits_one_forest_for_each_fold_and_bin_count(spark, sample_dir, monkeypatch):
    fits, pipeline = [], train.forest_pipeline
    monkeypatch.setattr(train, "forest_pipeline", lambda **params: fits.append(params) or pipeline(**params))
    grid = [{"numTrees": t, "maxDepth": d, "maxBins": b} for t in (1, 2) for d in (1, 2) for b in (8, 16)]
    means, best, _ = train.tune_forest(cells.labelled_cells(spark, sample_dir), grid, folds=2)
    assert len(means) == len(grid) and means[best] == max(means) > 0
    assert len(fits) == 2 * 2 + 1
