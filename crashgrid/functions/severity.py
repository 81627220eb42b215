"""Crash severity classification and its numeric weight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Damage labels of the police entity extract that the severity rules test.
SEVERE_DAMAGE = ["demolished(repair impractical)", "severe"]
MINOR_DAMAGE = ["minor", "no damage (none visible)"]
MODERATE_DAMAGE = "moderate"

# Weight of each severity class in the risk score.
SEVERITY_WEIGHTS = {"minor": 1, "moderate": 2, "severe": 3}


def crash_severity(casualty: Column, crashes: Column, damage: Column, vehicles: Column) -> Column:
    """Ordered rules, first match wins; a comparison with null is false.

    severe: casualty >= 3 or crashes >= 3 or vehicles >= 3 or severe damage.
    minor: casualty in (0, 1), or one crash with minor or no damage.
    moderate: casualty in 1..2, or 1..2 crashes with moderate damage.
    """
    def sure(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    severe = sure((casualty >= 3) | (crashes >= 3) | (vehicles >= 3) | damage.isin(*SEVERE_DAMAGE))
    minor = sure(casualty.isin(0, 1) | ((crashes == 1) & damage.isin(*MINOR_DAMAGE)))
    moderate = sure(casualty.between(1, 2) | (crashes.between(1, 2) & (damage == MODERATE_DAMAGE)))
    return (F.when(severe, "severe").when(minor, "minor")
            .when(moderate, "moderate").otherwise("unknown"))


def severity_weight(col: Column) -> Column:
    """minor 1, moderate 2, severe 3, anything else 0."""
    expr = F.lit(0)
    for label, weight in SEVERITY_WEIGHTS.items():
        expr = F.when(col == label, weight).otherwise(expr)
    return expr.cast("int")
