"""The polling site list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import shortest_double_text
from .schemas import POLL_SITES


def load_sites(sites: DataFrame) -> DataFrame:
    """City and coordinates of every geocoded site, with the ``"lat,lon"`` request point."""
    located = sites.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return located.select(
        F.col("full_address").alias("city"),
        F.col("y").alias("latitude"),
        F.col("x").alias("longitude"),
        F.concat(shortest_double_text(F.col("y")), F.lit(","), shortest_double_text(F.col("x"))).alias("point"),
    )


def read_site_csv(spark, path: str) -> DataFrame:
    """The geocoder's site list as exported (CSV with a header, quoted commas), fixed schema."""
    return spark.read.schema(POLL_SITES).option("header", True).option("quote", '"').option("escape", '"') \
        .option("multiLine", True).csv(path)
