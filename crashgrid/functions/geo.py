"""The map grid: coordinates rounded to a fixed number of decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_DIGITS = 3  # about 111 m north to south


def geo_bin(col: Column, digits: int = GRID_DIGITS) -> Column:
    """Round a coordinate half away from zero on its decimal value."""
    return F.round(col, digits)
