"""Risk-tier models: labelled cells, feature encoding, training, tuning and scoring."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import period_from_band
from ..ml import features as fx
from ..ml import metrics, train
from ..operators import cells as cells_op
from ..operators import profile, risk
from ..operators.scan import position_in_group
from ..session import concurrently, materialize, model_path, table_path
from ..sources.tables import write_table
from . import cells, claims

FOREST = "risk_forest"
# Written last, so a save that broke off is not taken for a model.
SAVED = "_saved"


def labelled(spark: SparkSession, src: str, features: DataFrame | None = None) -> DataFrame:
    """Feature rows (built unless given) with their risk tier and the train/test split column."""
    tiers = cells.tiered_cells(spark, src, features)
    return tiers.withColumn("split", fx.split_column())


def categorical_indexing(spark: SparkSession, src: str) -> DataFrame:
    """Index of every seen categorical value (most frequent first) and the fixed label codes."""
    rows = labelled(spark, src)
    parts = []
    for c in fx.CATEGORICAL_FEATURES:
        counts = rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.count(F.lit(1)).alias("frequency"))
        ranked = counts.withColumn(
            "index", (F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("value"))) - 1).cast("int"))
        parts.append(ranked.select(F.lit(c).alias("column_name"), "value", "frequency", "index"))
    # The label keeps fixed codes (low 0, moderate 1, high 2), with a row for each tier.
    codes = spark.createDataFrame(list(enumerate(fx.LEVELS)), "index int, value string")
    level_counts = rows.groupBy(F.col("hotspot_risk_level").alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
    labels = codes.join(F.broadcast(level_counts), on="value", how="left")
    parts.append(labels.select(F.lit("hotspot_risk_level").alias("column_name"), "value",
                               F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"), "index"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fitted_assembly(spark: SparkSession, src: str):
    rows = cells.cell_feature_rows(spark, src)
    model = fx.assembly_pipeline().fit(rows)
    return rows, model


def one_hot_encoding(spark: SparkSession, src: str) -> DataFrame:
    """Per cell and categorical: group size and the hot slot (null for null or unseen)."""
    rows, model = _fitted_assembly(spark, src)
    sizes = [len(v) for v in model.stages[0].labelsArray]
    out = model.transform(rows)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("size"),
                        F.when(F.col(fx.idx(c)) < n, F.col(fx.idx(c)).cast("int")).alias("hot_slot"))
               for c, n in zip(fx.CATEGORICAL_FEATURES, sizes)]
    return out.select(*fx.KEY, F.explode(F.array(*structs)).alias("g")).select(*fx.KEY, "g.*")


def feature_assembly(spark: SparkSession, src: str) -> DataFrame:
    """Each cell's 24 numerics followed by its seven one-hot groups, as an array."""
    rows, model = _fitted_assembly(spark, src)
    return model.transform(rows).select(*fx.KEY, vector_to_array(F.col("assembled")).alias("features"))


def feature_scaling(spark: SparkSession, src: str) -> DataFrame:
    """Assembled features divided by each slot's sample standard deviation."""
    rows, model = _fitted_assembly(spark, src)
    assembled = model.transform(rows)
    scaled = fx.scaler().fit(assembled).transform(assembled)
    return scaled.select(*fx.KEY, vector_to_array(F.col("features")).alias("scaled"))


def train_test_split(spark: SparkSession, src: str) -> DataFrame:
    return labelled(spark, src).select(*fx.KEY, "split")


def _train_and_save(spark: SparkSession, src: str, features: DataFrame | None = None):
    rows = materialize(labelled(spark, src, features))
    model = train.train_forest(rows.where(F.col("split") == "train"))
    path = model_path(spark, src, FOREST)
    train.save_model(model, path)
    _file(spark, f"{path}/{SAVED}", lambda fs, file: fs.create(file).close())
    return rows, model, path


def forest_model(spark: SparkSession, src: str, features: DataFrame | None = None):
    """The saved forest for ``src``, trained (on ``features`` if given) and saved first when there is none."""
    path = model_path(spark, src, FOREST)
    if _exists(spark, path):
        return train.load_model(path)
    return _train_and_save(spark, src, features)[1]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the model at ``path`` was saved to the end."""
    return _file(spark, f"{path}/{SAVED}", lambda fs, file: fs.exists(file))


def _file(spark: SparkSession, path: str, use):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return use(file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file)


def _test_predictions(model, rows: DataFrame) -> DataFrame:
    test = rows.where(F.col("split") == "test")
    return train.predict(model, test, [*fx.KEY, "hotspot_risk_level"])


def risk_forest_training(spark: SparkSession, src: str) -> DataFrame:
    """Fit the forest on the training cells, save it, check the saved copy, score the test cells."""
    rows, model, path = _train_and_save(spark, src)
    before = materialize(_test_predictions(model, rows))
    after = _test_predictions(train.load_model(path), rows)
    differing = before.exceptAll(after).count() + after.exceptAll(before).count()
    if differing:
        raise RuntimeError(f"reloaded model at {path} predicts differently on {differing} rows")
    return before


def test_predictions(spark: SparkSession, src: str) -> DataFrame:
    features = cells.cell_feature_rows(spark, src)
    return _test_predictions(forest_model(spark, src, features), labelled(spark, src, features))


def batch_hotspot_predictions(spark: SparkSession, src: str) -> DataFrame:
    """Every cell scored by the saved forest."""
    features = cells.cell_feature_rows(spark, src)
    return train.predict(forest_model(spark, src, features), features, fx.KEY)


def intersection_risk_check(spark: SparkSession, src: str) -> DataFrame:
    """Intersections of each municipality ranked by recorded crashes, with the highest tier that the model gives them.

    Shows whether intersections known to be dangerous are predicted to be so.
    """
    known = lambda c: F.col(c).isNotNull() & ~F.lower(c).contains("unknown")
    rows = claims.clean_claim_rows(spark, src).distinct().where(
        (F.lower("is_intersection_crash") == "yes") & known("municipality") & known("street") & known("cross_street"))
    placed = cells_op.with_grid(rows).select(
        F.lower("municipality").alias("municipality"), F.least(F.lower("street"), F.lower("cross_street")).alias("street_a"),
        F.greatest(F.lower("street"), F.lower("cross_street")).alias("street_b"), "total_crashes",
        "lat_bin", "lon_bin", period_from_band(F.col("time")).alias("time_period"))
    codes = F.create_map(*(F.lit(x) for i, level in enumerate(fx.LEVELS) for x in (level, i)))
    predicted = batch_hotspot_predictions(spark, src).select(*fx.KEY, codes[F.col("predicted_level")].alias("code"))
    crossings = materialize(placed.join(predicted, fx.KEY, "left").groupBy("municipality", "street_a", "street_b").agg(
        F.sum("total_crashes").cast("long").alias("total_crashes"), F.max("code").alias("code")))
    ranked = profile.shared_ranks(crossings, "municipality", "total_crashes", "crash_rank")
    level = F.when(F.col("code").isNotNull(), fx.decode_level(F.col("code")))
    return ranked.select("municipality", "street_a", "street_b", "total_crashes", "crash_rank", level.alias("predicted_level"))


def year_inputs(facts: DataFrame, conditions: DataFrame, year: int) -> DataFrame:
    """Feature rows as known before ``year``, with the tier that earlier crashes give them as ``history_level``."""
    features = cells_op.build_features(cells_op.profile_cells(facts.where(F.col("year") < year)), conditions)
    scored = risk.with_risk_score(features)
    tiers = risk.label_tiers(scored, risk.exact_cutoffs(scored))
    return tiers.withColumnRenamed("hotspot_risk_level", "history_level").withColumn("target_year", F.lit(year))


def next_year_risk_forecast(spark: SparkSession, src: str) -> DataFrame:
    """Risk tier of every known cell in the latest year and the one after it, forecast from earlier crashes.

    The forest learns from the year before the latest: inputs from before that
    year, tiers from that year alone.  The forecast for the latest year can so
    be held against what happened (``actual_level``).
    """
    facts, conditions = concurrently(lambda: claims.crash_fact_rows(spark, src), lambda: materialize(cells.condition_cells(spark, src)))
    latest = facts.agg(F.max("year")).first()[0]
    yearly = materialize(risk.yearly_risk(cells_op.with_grid(facts)).select(
        F.col("year").alias("of_year"), *(F.col(c).alias(f"of_{c}") for c in fx.KEY), F.col("hotspot_risk_level").alias("tier")))

    def known(year: int) -> DataFrame:
        rows = year_inputs(facts, conditions, year)
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in fx.KEY])
        happened = rows.join(yearly.where(F.col("of_year") == year), same, "left")
        tier = F.coalesce("tier", F.lit("low")) if year <= latest else F.lit(None).cast("string")
        return materialize(happened.withColumn("hotspot_risk_level", tier).drop(*yearly.columns))

    past, now, ahead = concurrently(*(lambda y=y: known(y) for y in ((latest or 0) - 1, latest or 0, (latest or 0) + 1)))
    columns = ["target_year", *fx.KEY, "history_level", F.col("hotspot_risk_level").alias("actual_level")]
    targets = now.unionByName(ahead)
    if past.isEmpty():
        none = [F.lit(None).cast(t).alias(c) for c, t in (("predicted_level", "string"), *((f"prob_{lv}", "double") for lv in fx.LEVELS))]
        return targets.where(F.lit(False)).select(*columns, *none)
    model = train.train_forest(past)
    train.save_model(model, model_path(spark, src, "next_year_forest"))
    return train.predict(model, targets, columns)


def risk_forest_holdout_metrics(spark: SparkSession, src: str) -> DataFrame:
    return metrics.weighted_metrics(test_predictions(spark, src))


def confusion_matrix(spark: SparkSession, src: str) -> DataFrame:
    return metrics.confusion(test_predictions(spark, src))


def per_class_metrics(spark: SparkSession, src: str) -> DataFrame:
    return metrics.class_metrics(test_predictions(spark, src))


def risk_forest_tuning(spark: SparkSession, src: str, grid: list[dict] | None = None) -> DataFrame:
    """Five-fold cross-validated accuracy per forest setting; the best is refit and saved with the results."""
    grid = grid or train.tuning_grid()
    rows = materialize(labelled(spark, src))
    means, best_i, best_model = train.tune_forest(rows.where(F.col("split") == "train"), grid,
                                                  parallelism=max(1, spark.sparkContext.defaultParallelism))
    table = spark.createDataFrame(
        [(g["numTrees"], g["maxDepth"], g["maxBins"], float(m), i == best_i) for i, (g, m) in enumerate(zip(grid, means))],
        "num_trees int, max_depth int, max_bins int, mean_accuracy double, best boolean")
    write_table(table, table_path(spark, src, "forest_cv_results"))
    train.save_model(best_model, model_path(spark, src, "risk_forest_tuned"))
    return spark.read.parquet(table_path(spark, src, "forest_cv_results"))


def _importances(spark: SparkSession, src: str, features: DataFrame | None = None):
    model = forest_model(spark, src, features)
    owners = train.slot_owners(model)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    totals: dict[str, float] = {c: 0.0 for c in fx.NUMERIC_FEATURES + fx.CATEGORICAL_FEATURES}
    for owner, w in zip(owners, weights):
        totals[owner] += float(w)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    return ranked


def feature_importance_ranking(spark: SparkSession, src: str) -> DataFrame:
    """The 31 source columns ranked by summed forest importance of their slots."""
    ranked = _importances(spark, src)
    return spark.createDataFrame([(i + 1, c, w) for i, (c, w) in enumerate(ranked)],
                                 "rank int, column_name string, importance double")


def top_feature_retrain(spark: SparkSession, src: str, k: int = 10) -> DataFrame:
    """Forest retrained on the ``k`` most important source columns, categoricals as indices."""
    features = cells.cell_feature_rows(spark, src)
    top = [c for c, _ in _importances(spark, src, features)[:k]]
    numeric = [c for c in fx.NUMERIC_FEATURES if c in top]
    categorical = [c for c in fx.CATEGORICAL_FEATURES if c in top]
    rows = materialize(fx.with_label(labelled(spark, src, features)))
    trainset = rows.where(F.col("split") == "train")
    sizes = trainset.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first() if categorical else None
    max_bins = max([32] + [int(sizes[c]) + 1 for c in categorical]) if categorical else 32
    model = train.top_k_pipeline(numeric, categorical, max_bins).fit(trainset)
    train.save_model(model, model_path(spark, src, "risk_forest_top_features"))
    return _test_predictions(model, rows)


def boosted_risk_training(spark: SparkSession, src: str, rounds: int = 100) -> DataFrame:
    """One-vs-rest boosted trees (100 rounds) on six categoricals and 24 numerics; test-cell predictions."""
    rows = materialize(fx.with_label(labelled(spark, src)))
    model = train.fit_boosted(rows.where(F.col("split") == "train"), rounds)
    scored = train.predict_boosted(model, rows.where(F.col("split") == "test"), [*fx.KEY, "hotspot_risk_level"])
    return scored.select(*fx.KEY, "hotspot_risk_level", fx.decode_level(F.col("prediction")).alias("predicted_level"))


def stratified_fold_scores(spark: SparkSession, src: str, folds: int = 5, rounds: int = 100) -> DataFrame:
    """Boosted model scored over shuffled stratified folds, with the mean over folds."""
    rows = fx.with_label(labelled(spark, src)).withColumn(
        "_order", F.xxhash64(*[F.col(c) for c in fx.KEY], F.lit(fx.SPLIT_SEED)))
    rows = position_in_group(rows, ["hotspot_risk_level"], ["_order", *fx.KEY], "_pos",
                             slices=F.shiftright("_order", 48))
    rows = materialize(rows.withColumn("fold", F.pmod(F.col("_pos"), F.lit(folds)).cast("int")))

    def score_fold(k: int):
        model = train.fit_boosted(rows.where(F.col("fold") != k), rounds)
        scored = train.predict_boosted(model, rows.where(F.col("fold") == k), ["hotspot_risk_level"]).withColumn(
            "predicted_level", fx.decode_level(F.col("prediction")))
        m = metrics.weighted_metrics(scored).first()
        return (str(k), int(m["test_rows"]), m["accuracy"], m["weighted_f1"])

    # The folds are independent fits: submit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        scores = list(pool.map(score_fold, range(folds)))
    mean_acc = sum(s[2] for s in scores) / folds
    mean_f1 = sum(s[3] for s in scores) / folds
    scores.append(("mean", sum(s[1] for s in scores), mean_acc, mean_f1))
    return spark.createDataFrame(scores, "fold string, rows long, accuracy double, weighted_f1 double")
