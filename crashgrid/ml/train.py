"""Fitting, saving and scoring the risk models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import features as fx
from .nested import nested_accuracy

FOREST_SEED = 42


def forest(num_trees: int = 100, max_depth: int = 10, max_bins: int = 32, seed: int = FOREST_SEED,
           features_col: str = "features") -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features_col, labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)


def forest_pipeline(**params) -> Pipeline:
    """Index, encode, assemble, scale, then a random forest."""
    return Pipeline(stages=fx.preprocessing() + [forest(**params)])


def train_forest(train: DataFrame, **params) -> PipelineModel:
    return forest_pipeline(**params).fit(fx.with_label(train))


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows: decoded level and the three class probabilities."""
    scored = model.transform(rows)
    probs = vector_to_array(F.col("probability"))
    return scored.select(*keep, fx.decode_level(F.col("prediction")).alias("predicted_level"),
                         *[probs[i].alias(f"prob_{lv}") for i, lv in enumerate(fx.LEVELS)])


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def tuning_grid(trees=(50, 100, 150), depths=(5, 10, 15), bins=(32, 64)) -> list[dict]:
    """Settings in tie-break order: fewer trees, then smaller depth, then fewer bins."""
    return [{"numTrees": t, "maxDepth": d, "maxBins": b} for t in trees for d in depths for b in bins]


def fold_column(key_cols, folds: int, seed: int = FOREST_SEED):
    """Fold number 0..folds-1 from a seeded hash of the key: the same for any partitioning."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed), F.lit("fold")), F.lit(folds)).cast("int")


def tune_forest(train: DataFrame, grid: list[dict], folds: int = 5, seed: int = FOREST_SEED,
                parallelism: int = 4, key_cols=fx.KEY):
    """Mean k-fold accuracy of every forest setting, and the best setting refit on all rows.

    Folds come from a seeded hash of the cell key, so they do not depend on how
    the rows are partitioned.  For each fold and number of bins, one forest with
    the most trees and the greatest depth is fit, and the smaller settings are
    scored on the part of it that they would have grown (see :mod:`.nested`).  These fits
    are independent Spark jobs, submitted from a pool of plain threads.  Returns
    the mean accuracies in grid order, the index of the best setting (first maximum in
    grid order) and its refit pipeline model.
    """
    labelled = fx.with_label(train).withColumn("_fold", fold_column(key_cols, folds, seed))
    sizes = {b: [(g["numTrees"], g["maxDepth"]) for g in grid if g["maxBins"] == b] for b in dict.fromkeys(g["maxBins"] for g in grid)}

    def score(task):
        bins, k = task
        trees, depths = zip(*sizes[bins])
        model = forest_pipeline(num_trees=max(trees), max_depth=max(depths), max_bins=bins).fit(labelled.where(F.col("_fold") != k))
        held_out = PipelineModel(model.stages[:-1]).transform(labelled.where(F.col("_fold") == k))
        return nested_accuracy(model.stages[-1], held_out, sizes[bins])

    tasks = [(bins, k) for bins in sizes for k in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = dict(zip(tasks, pool.map(score, tasks)))
    means = [sum(scores[g["maxBins"], k][g["numTrees"], g["maxDepth"]] for k in range(folds)) / folds for g in grid]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    chosen = grid[best]
    best_model = forest_pipeline(num_trees=chosen["numTrees"], max_depth=chosen["maxDepth"],
                                 max_bins=chosen["maxBins"]).fit(fx.with_label(train))
    return means, best, best_model


def slot_owners(model: PipelineModel, numeric=fx.NUMERIC_FEATURES, categorical=fx.CATEGORICAL_FEATURES) -> list[str]:
    """Source column of every assembled slot, from the fitted indexer's label counts."""
    owners = list(numeric)
    labels = model.stages[0].labelsArray
    for c, values in zip(categorical, labels):
        owners += [c] * len(values)
    return owners


def top_k_pipeline(numeric: list[str], categorical: list[str], max_bins: int) -> Pipeline:
    """Forest on numerics as they are and categoricals as plain indices."""
    stages = []
    if categorical:
        stages.append(fx.indexer(categorical))
    stages.append(VectorAssembler(inputCols=list(numeric) + [fx.idx(c) for c in categorical],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(forest(max_bins=max_bins))
    return Pipeline(stages=stages)


def boosted_categoricals() -> list[str]:
    """The boosted model's categoricals: all but the time of day."""
    return [c for c in fx.CATEGORICAL_FEATURES if c != "time_period"]


def fit_boosted(train: DataFrame, rounds: int = 100, categorical=None, classes: int = len(fx.LEVELS)) -> PipelineModel:
    """One-vs-rest gradient-boosted trees: one binary model per tier, after shared preprocessing.

    The per-tier fits are independent Spark jobs submitted from plain worker
    threads.  Each binary model writes its own raw-score column; the predicted
    tier is the one with the largest positive margin (see :func:`predict_boosted`).
    """
    cats = categorical if categorical is not None else boosted_categoricals()
    prep = Pipeline(stages=[fx.indexer(cats), fx.encoder(cats), fx.assembler(fx.NUMERIC_FEATURES, cats),
                            fx.scaler()]).fit(train)
    data = prep.transform(train).select("features", "label").persist()
    try:
        def fit_class(c: int):
            binary = data.withColumn("_is_class", (F.col("label") == float(c)).cast("double"))
            gbt = GBTClassifier(featuresCol="features", labelCol="_is_class", maxIter=rounds, seed=FOREST_SEED)
            model = gbt.fit(binary)
            return (model.setRawPredictionCol(f"_raw{c}").setPredictionCol(f"_pred{c}")
                    .setProbabilityCol(f"_prob{c}"))
        with ThreadPoolExecutor(max_workers=classes) as pool:
            per_class = list(pool.map(fit_class, range(classes)))
    finally:
        data.unpersist()
    return PipelineModel(stages=list(prep.stages) + per_class)


def predict_boosted(model: PipelineModel, rows: DataFrame, keep: list[str], classes: int = len(fx.LEVELS)) -> DataFrame:
    """Predicted tier: the class whose binary model gives the largest margin (first on ties)."""
    scored = model.transform(rows)
    margins = [vector_to_array(F.col(f"_raw{c}"))[1] for c in range(classes)]
    best = F.lit(classes - 1).cast("double")
    for c in reversed(range(classes - 1)):
        beats_rest = F.lit(True)
        for d in range(c + 1, classes):
            beats_rest = beats_rest & (margins[c] >= margins[d])
        best = F.when(beats_rest, float(c)).otherwise(best)
    return scored.select(*keep, best.alias("prediction"))
