"""Live weather and traffic feeds: message sources, decoding and publishing.

A feed is a message topic with the broker's columns (key, value, topic,
partition, offset, timestamp).  The same decoding runs over a batch table of
messages, a file stream, or a Kafka subscription.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType, VariantType

from ..functions.dates import instant
from ..functions.geo import geo_bin
from .schemas import MESSAGES
from .tables import spread, table_location

# Fields of a weather reading and their JSON types.
WEATHER_FIELDS = {
    "name": "string", "latitude": "double", "longitude": "double", "date": "string",
    "weather": "string", "weather_description": "string", "temp": "double",
    "visibility": "int", "clouds": "int", "rain": "double", "snow": "double",
}

# Fields of a traffic reading and their JSON types.
TRAFFIC_FIELDS = {
    "latitude": "double", "longitude": "double", "current_speed": "int",
    "free_flow_speed": "int", "current_travel_time": "int", "free_flow_travel_time": "int",
    "confidence": "double", "road_closure": "boolean", "date": "string",
}

WEATHER_TOPIC = "weather_data"
TRAFFIC_TOPIC = "traffic_data"
TOPICS = {"weather": WEATHER_TOPIC, "traffic": TRAFFIC_TOPIC}


def read_message_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stored topic as a batch DataFrame of broker messages, spread over all cores."""
    return spread(spark.read.schema(MESSAGES).parquet(table_location(source_dir, name)))


def stream_message_table(spark: SparkSession, source_dir: str, name: str,
                         max_files_per_trigger: int | None = None, spread_to: int | None = None) -> DataFrame:
    """The same stored topic read as a stream.

    Files or folders of part files named ``<name>.parquet`` or
    ``<name>-<part>.parquet`` in ``source_dir`` are the topic; those that appear
    later are picked up by later micro-batches.
    """
    reader = spark.readStream.format("parquet").schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(f"{source_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
    # A micro-batch read from a few large files arrives in few partitions; spread
    # the messages so every core shares the JSON decoding.
    return stream.repartition(spread_to) if spread_to else stream


def stored_bytes(spark: SparkSession, source_dir: str, name: str) -> int:
    """Size of the files that :func:`stream_message_table` reads."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
    fs = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(f.getPath()).getLength() for f in fs.globStatus(files) or [])


def write_end_message(spark: SparkSession, path: str) -> None:
    """Write a message dated far in the future, which closes every window of a stream that reads it.

    Only for streams whose input ends: whatever comes after it is late.
    """
    # With coordinates, as joins drop readings without them before the watermark sees their time.
    message = (None, b'{"latitude": 0.0, "longitude": 0.0, "date": "9999-01-01T00:00:00+00:00"}', "end", -1, -1, datetime(9999, 1, 1), 0)
    spark.createDataFrame([message], MESSAGES).write.parquet(path)


def subscribe(spark: SparkSession, servers: str, topic: str,
              starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


_PARSED_TYPES = {"double": DoubleType(), "int": IntegerType(), "boolean": BooleanType(), "string": VariantType()}


MESSAGE_KEY = ("partition", "offset")


def is_object(value) -> Column:
    """Whether a message value is a JSON object."""
    return F.json_object_keys(value.cast("string")).isNotNull()


def _decode(messages: DataFrame, fields: dict[str, str], carry) -> DataFrame:
    """Read JSON fields by name with strict types, in one parse per message.

    ``from_json`` already nulls a number field holding text, an integer field
    holding a fraction and a boolean field holding anything else; string fields
    are read as VARIANT so that objects or numbers standing in for text can be
    told apart and nulled.  A value that is not a JSON object (not JSON, an
    array, a scalar, or a truncated object) nulls every field.
    """
    schema = StructType([StructField(n, _PARSED_TYPES[k]) for n, k in fields.items()])
    staged = messages.select(
        *carry,
        is_object(F.col("value")).alias("_is_object"),
        F.from_json(F.col("value").cast("string"), schema, {"allowNonNumericNumbers": "false"}).alias("_j"))
    cols = []
    for name, kind in fields.items():
        value = F.col(f"_j.{name}")
        if kind == "string":
            value = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        cols.append(F.when(F.col("_is_object"), value).alias(name))
    return staged.select(*carry, *cols)


def decode_weather(messages: DataFrame, carry=MESSAGE_KEY) -> DataFrame:
    """Typed weather readings with UTC event time and grid-rounded coordinates, after the message columns ``carry``."""
    raw = _decode(messages, WEATHER_FIELDS, carry)
    return raw.select(
        *carry, "name",
        geo_bin(F.col("latitude")).alias("latitude"),
        geo_bin(F.col("longitude")).alias("longitude"),
        instant(F.col("date")).alias("event_time"),
        "weather", "weather_description", "temp", "visibility", "clouds", "rain", "snow")


def decode_traffic(messages: DataFrame, carry=MESSAGE_KEY) -> DataFrame:
    """Typed traffic readings with UTC event time, rounded coordinates and speed difference, after ``carry``."""
    raw = _decode(messages, TRAFFIC_FIELDS, carry)
    return raw.select(
        *carry,
        geo_bin(F.col("latitude")).alias("latitude"),
        geo_bin(F.col("longitude")).alias("longitude"),
        "current_speed", "free_flow_speed", "current_travel_time", "free_flow_travel_time",
        "confidence", "road_closure",
        instant(F.col("date")).alias("event_time"),
        (F.col("current_speed") - F.col("free_flow_speed")).cast("int").alias("speed_diff"))


def to_messages(readings: DataFrame, fields: list[str], key) -> DataFrame:
    """One ``(key, value)`` message per reading; value is the JSON of ``fields``, nulls kept."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(key.cast("string").alias("key"), value.alias("value"))


def weather_messages(readings: DataFrame) -> DataFrame:
    """Weather readings keyed by site name, ``unknown`` when it is missing or empty."""
    key = F.when(F.coalesce(F.length("name"), F.lit(0)) > 0, F.col("name")).otherwise(F.lit("unknown"))
    return to_messages(readings, list(WEATHER_FIELDS), key)


def traffic_messages(readings: DataFrame) -> DataFrame:
    """Traffic readings under the constant key ``traffic``."""
    return to_messages(readings, list(TRAFFIC_FIELDS), F.lit("traffic"))


def publish(messages: DataFrame, topic: str, fmt: str = "kafka", path: str | None = None,
            options: dict | None = None) -> None:
    """Publish messages to ``topic``: through Kafka, or as JSON lines under ``path``."""
    if fmt == "kafka":
        (messages.withColumn("topic", F.lit(topic)).write.format("kafka")
         .options(**(options or {})).save())
    else:
        messages.withColumn("topic", F.lit(topic)).write.mode("overwrite").format(fmt).save(path)
