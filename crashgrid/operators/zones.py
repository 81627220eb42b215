"""Zones: map cells that touch, merged into places."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import EXACT
from ..session import materialize
from .components import connected_components

# Half of the eight directions; the other half finds the same pairs.
FORWARD = [(y, x) for y, x in product((-1, 0, 1), repeat=2) if (y, x) > (0, 0)]


def merge_cells(cells: DataFrame) -> DataFrame:
    """Add the zone of every cell, a zone being all cells of one time of day that touch, directly or through others.

    Cells touch when both coordinates, in whole thousandths, differ by one at
    most.  ``zone_lat`` and ``zone_lon`` are those of the zone's cell with the
    smallest latitude, then longitude.  A cell with a null coordinate touches none.
    """
    thousandths = lambda c: F.round(F.col(c) * 1000).cast("long")
    node = F.struct("time_period", thousandths("lat_bin").alias("y"), thousandths("lon_bin").alias("x"))
    placed = materialize(cells.withColumn("cell", node))
    steps = F.explode(F.array(*(F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in FORWARD)))
    moved = placed.select(F.col("cell").alias("a"), steps.alias("step")).select("a", F.struct(
        F.col("a.time_period"), (F.col("a.y") + F.col("step.y")).alias("y"), (F.col("a.x") + F.col("step.x")).alias("x")).alias("b"))
    known = placed.select(F.col("cell").alias("b")).where("b.y IS NOT NULL AND b.x IS NOT NULL")
    zones = connected_components(moved.join(known, "b", "left_semi"))
    zoned = placed.join(zones, placed.cell == zones.node, "left").withColumn("zone", F.coalesce("component", "cell"))
    totals = zoned.groupBy("zone").agg(
        F.min(F.struct("cell", "lat_bin", "lon_bin")).alias("first"), F.count(F.lit(1)).alias("zone_cells"),
        F.sum("total_crashes").cast("long").alias("zone_crashes"), F.sum(F.col("risk_score").cast(EXACT)).cast("double").alias("zone_risk_score"))
    return zoned.select("zone", *cells.columns).join(totals, "zone").select(
        *cells.columns, F.col("first.lat_bin").alias("zone_lat"), F.col("first.lon_bin").alias("zone_lon"),
        "zone_cells", "zone_crashes", "zone_risk_score")
