"""Model inputs: numeric features, one-hot categoricals, scaling and the label."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = [
    "lat_bin", "lon_bin", "avg_speed_limit", "avg_total_vehicles_involved", "avg_total_casualty",
    "pct_intersection_crash", "pct_pedestrian_involved", "pct_distraction_involved", "pct_drug_involved",
    "pct_impaired_involved", "pct_speed_involved", "pct_is_weekend", "pct_is_rush_hour",
    "avg_temp", "avg_visibility", "avg_clouds", "max_rain", "max_snow", "avg_speed", "avg_flow_speed",
    "avg_travel_time", "avg_flow_travel_time", "avg_speed_diff", "had_closure",
]
CATEGORICAL_FEATURES = ["municipality", "time_period", "weather", "season", "road_condition",
                        "last_weather", "last_weather_description"]
LEVELS = ["low", "moderate", "high"]  # class 0, 1, 2
KEY = ["lat_bin", "lon_bin", "time_period"]
SPLIT_SEED = 42
TEST_SHARE = 0.2


def idx(c: str) -> str:
    return f"{c}_idx"


def vec(c: str) -> str:
    return f"{c}_vec"


def label_column(level: Column) -> Column:
    """Tier as class index (low 0, moderate 1, high 2), carrying nominal metadata so
    every model knows there are three classes."""
    index = F.when(level == "low", 0.0).when(level == "moderate", 1.0).when(level == "high", 2.0)
    meta = {"ml_attr": {"type": "nominal", "name": "label", "vals": LEVELS}}
    return index.alias("label", metadata=meta)


def decode_level(prediction: Column) -> Column:
    """Class 0, 1, 2 to low, moderate, high; anything else ``unknown``."""
    out = F.lit("unknown")
    for i, name in reversed(list(enumerate(LEVELS))):
        out = F.when(prediction == float(i), name).otherwise(out)
    return out


def split_column(key_cols=KEY, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """'train' or 'test' from a seeded hash of the cell key.

    The assignment depends only on the key and the seed, never on partitioning,
    row order, label or features.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed)), F.lit(1_000_000))
    return F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train")


def indexer(columns=CATEGORICAL_FEATURES) -> StringIndexer:
    """Most frequent value first (ties by value); null and unseen values share the extra index."""
    return StringIndexer(inputCols=list(columns), outputCols=[idx(c) for c in columns],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def encoder(columns=CATEGORICAL_FEATURES) -> OneHotEncoder:
    """One slot per seen value; the extra (null/unseen) index is the dropped last slot."""
    return OneHotEncoder(inputCols=[idx(c) for c in columns], outputCols=[vec(c) for c in columns],
                         dropLast=True, handleInvalid="error")


def assembler(numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES, out: str = "assembled") -> VectorAssembler:
    return VectorAssembler(inputCols=list(numeric) + [vec(c) for c in categorical], outputCol=out,
                           handleInvalid="keep")


def scaler(inp: str = "assembled", out: str = "features") -> StandardScaler:
    return StandardScaler(inputCol=inp, outputCol=out, withStd=True, withMean=False)


def preprocessing(numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> list:
    """Index, one-hot encode, assemble and scale: the stages before a classifier."""
    return [indexer(categorical), encoder(categorical), assembler(numeric, categorical), scaler()]


def assembly_pipeline(categorical=CATEGORICAL_FEATURES) -> Pipeline:
    return Pipeline(stages=[indexer(categorical), encoder(categorical), assembler(NUMERIC_FEATURES, categorical)])


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", label_column(F.col("hotspot_risk_level")))
