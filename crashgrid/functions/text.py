"""Text cleaning and parsing of free-text crash attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_non_ascii(col: Column) -> Column:
    """Delete every character outside U+0000-U+007F; nothing else changes."""
    return F.regexp_replace(col, r"[^\x{0000}-\x{007F}]", "")


def first_int(col: Column) -> Column:
    """First run of ASCII digits as an int; null when there is none or it overflows."""
    digits = F.regexp_extract(col, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def address(street: Column, municipality: Column) -> Column:
    """``"street, municipality"``, skipping whichever part is null."""
    return F.concat_ws(", ", street, municipality)


def as_boolean(col: Column) -> Column:
    """Lenient yes/no reading: yes/true/y/1 is true, no/false/n/0 false, else null."""
    text = F.lower(col.cast("string"))
    return (F.when(text.isin("yes", "true", "y", "1"), F.lit(True))
            .when(text.isin("no", "false", "n", "0"), F.lit(False)))


def flag_if_equal(col: Column, value) -> Column:
    """1 when ``col`` equals ``value`` exactly, else 0 (null gives 0)."""
    return F.when(col == F.lit(value), 1).otherwise(0).cast("int")


def shortest_double_text(col: Column) -> Column:
    """The shortest decimal text that reads back to the same double.

    Spark's double-to-string cast already produces the shortest round-tripping
    digits; it only switches to scientific notation outside [1e-3, 1e7), which
    this rewrites in plain positional form.  ``-0.0`` stays as written.
    """
    text = col.cast("string")
    plain = F.regexp_replace(F.format_number(col.cast("decimal(38,18)"), 18), ",", "")
    plain = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", ".0")
    return F.when(col.isNull(), F.lit(None)).when(text.contains("E"), plain).otherwise(text)


def null_text(col: Column) -> Column:
    """Coordinate text for serving keys: the shortest text, or ``null`` when missing."""
    return F.coalesce(shortest_double_text(col), F.lit("null"))
