"""Columnar table I/O: named inputs under a folder, and overwrite-in-place outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read input ``name`` from ``source_dir`` with its fixed schema.

    Parquet keeps column pruning and filter push-down into the scan; the schema is
    declared, never inferred.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    path = table_location(source_dir, name) if fmt == "parquet" else f"{source_dir.rstrip('/')}/{name}"
    return reader.load(path)


def write_table(df: DataFrame, path: str, codec: str = "snappy", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing any earlier version of the table."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, codec: str = "snappy",
                     fmt: str = "parquet") -> DataFrame:
    """Write a stage's output and continue from the written copy.

    Reading the table back cuts the lineage, so later stages and retries start
    from stored files instead of recomputing the whole upstream plan.
    """
    write_table(df, path, codec=codec, fmt=fmt)
    return spark.read.format(fmt).load(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer.

    A Parquet row group cannot be split, so a small file of CPU-heavy rows (JSON
    messages) may arrive as one partition; spreading it lets every core decode.
    Large inputs that already arrive in many partitions are left untouched, so
    no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
