"""Order-independent arithmetic for measures that are later rounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"


def exact_avg(col: Column) -> Column:
    """Mean of a double column summed in decimal arithmetic, returned as a double.

    A floating-point sum depends on the order partitions are combined in, so the
    same rows could give 4.745 on one run and 4.744999999999999 on another, and a
    later rounding to two places could flip.  Summing the values' decimal form is
    exact, so the mean is the same however the work is split.  If a value or the
    sum does not fit the decimal type, the mean is that of the doubles.
    """
    exact = col.try_cast(EXACT)
    mean = F.coalesce(F.try_avg(exact).cast("double"), F.avg(col))
    return F.when(F.count(exact) == F.count(col), mean).otherwise(F.avg(col))


def round_exact(col: Column, digits: int) -> Column:
    """Round the exact value of a double, halves away from zero.

    ``round`` works on the short decimal text, so 1.005, which is slightly less
    than that, would become 1.01.  ``format_number`` rounds the exact value but
    takes halves to the even digit; exact halves are those where doubling the
    value ``digits + 1`` times gives an odd whole number.
    """
    doubled = col * F.lit(2.0 ** (digits + 1))
    half = (doubled == F.floor(doubled)) & (F.pmod(doubled, F.lit(2.0)) == 1)
    exact = F.replace(F.format_number(col, digits), F.lit(","), F.lit("")).try_cast("double")
    return F.when(half, F.round(col, digits)).otherwise(F.coalesce(exact, col))
