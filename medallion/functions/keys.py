"""Deterministic surrogate keys.

The key is the MD5 of a canonical text rendering of the listed columns.  The
rendering is unambiguous: text is length-prefixed, NULL has its own token that
no value renders to, decimals keep their scale and wall-clock timestamps are
written as their own text (``2025-01-15 08:30:00.1``), which involves no time
zone.  Two rows get the same key exactly when the listed columns
are equal, NULL matching only NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "\x1f"
NULL_TOKEN = "~"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def render(c: Column, data_type: T.DataType) -> Column:
    """Canonical text of one value; NULL stays NULL."""
    if isinstance(data_type, T.StringType):
        return F.concat(F.length(c).cast("string"), F.lit(":"), c)
    if isinstance(data_type, T.TimestampNTZType):
        return c.cast("string")
    if isinstance(data_type, T.TimestampType):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    return c.cast("string")


def surrogate_key(df: DataFrame, columns: list[str]) -> Column:
    """MD5 key over ``columns`` of ``df`` in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(render(F.col(name), types[name]), F.lit(NULL_TOKEN)) for name in columns]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
