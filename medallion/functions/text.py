"""Text standardization.

Trimming removes the ASCII space (U+0020) only: a trailing no-break space or a
tab is data, not padding, and must survive so that checks can flag it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 spaces from both ends."""
    return F.trim(c, F.lit(" "))


def upper_trimmed(c: Column, empty_as_null: bool = False) -> Column:
    """Trim spaces and upper-case; optionally turn an empty result into NULL."""
    out = F.upper(trim_spaces(c))
    return F.nullif(out, F.lit("")) if empty_as_null else out


def clean_label(c: Column, unknown: str = "Unknown") -> Column:
    """Trim a catalog label; NULL, empty and exactly 'N/A' become ``unknown``."""
    trimmed = trim_spaces(c)
    return F.coalesce(F.nullif(F.nullif(trimmed, F.lit("")), F.lit("N/A")), F.lit(unknown))


def flag_to_boolean(c: Column, true_value: str = "Y", false_value: str = "N") -> Column:
    """A trimmed, upper-cased Y/N flag as a boolean; anything else is NULL."""
    norm = F.upper(trim_spaces(c))
    return F.when(norm == true_value, F.lit(True)).when(norm == false_value, F.lit(False))
