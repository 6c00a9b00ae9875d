"""Numeric conversions.

Casting a double to a decimal rounds its shortest decimal form half away from
zero (0.005 becomes 0.01), which is what a warehouse loading text-like values
does.  Counts stored as doubles are rounded before becoming integers because a
plain cast would truncate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Exact decimal; a value that does not fit fails the query (ANSI cast)."""
    return c.cast(f"decimal({precision},{scale})")


def to_int(c: Column) -> Column:
    """Integer code or count, rounding half away from zero first."""
    return F.round(c, 0).cast("int")


def null_unless_positive(c: Column) -> Column:
    """Keep values above zero; zero, negatives and NULL become NULL."""
    return F.when(c > 0, c)


def zero_if_null(c: Column, data_type: str = "decimal(10,2)") -> Column:
    """NULL becomes 0, keeping the column's type (coalesce would widen it)."""
    return F.coalesce(c, F.lit(0)).cast(data_type)
