"""Loading of raw deliveries, with a report of what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators.profile import column_profile
from ..sources.extracts import load_extracts


def load_report(spark: SparkSession, delivery_dir: str, target_dir: str) -> DataFrame:
    """Load the crash extracts of a delivery into ``target_dir`` and describe every column of the loaded tables."""
    tables = load_extracts(spark, delivery_dir, target_dir)
    return reduce(DataFrame.unionByName, [column_profile(table, name) for name, table in tables.items()])
