"""Starting, previewing and stopping streaming queries with explicit sinks and triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .store import state_width


def start(stream: DataFrame, sink: str = "parquet", mode: str = "append", checkpoint: str | None = None,
          path: str | None = None, interval: str | None = None, name: str | None = None,
          options: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` into ``sink`` (parquet, json, console, memory, kafka, ...).

    ``interval`` sets a processing-time trigger ("30 seconds"); without it the
    query processes what is available now and stops.  File and Kafka sinks need
    a checkpoint so a restart neither loses nor repeats output.
    """
    writer = stream.writeStream.format(sink).outputMode(mode).options(**(options or {}))
    if sink == "console":
        writer = writer.option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    with state_width(stream.sparkSession, state_partitions):
        return writer.start()


def preview(spark: SparkSession, stream: DataFrame, name: str, mode: str = "append",
            sql: str | None = None) -> DataFrame:
    """Run a stream into an in-memory table called ``name`` and query it with SQL.

    The memory sink keeps its rows on the driver: use it to inspect small or
    sampled streams while developing, never as a production sink.
    """
    query = start(stream, sink="memory", mode=mode, name=name)
    query.awaitTermination()
    return spark.sql(sql or f"SELECT * FROM {name}")
