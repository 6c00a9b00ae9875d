"""Load lineage: every landed row records its file and its load instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_lineage(
    rows: DataFrame,
    loaded_at: dt.datetime,
    source_file: str | None = None,
    file_column: str = "_source_file",
    loaded_column: str = "_loaded_at",
) -> DataFrame:
    """Stamp rows with their source file and the caller's load instant.

    ``loaded_at`` is supplied by the caller, once per load, so every row of a
    load carries the same instant and reruns can be compared.  A naive
    ``datetime`` is taken as UTC.  When ``source_file`` is given it overrides
    any file column already present; otherwise the existing column is kept.
    """
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=dt.timezone.utc)
    instant = F.lit(loaded_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    if source_file is not None:
        rows = rows.withColumn(file_column, F.lit(source_file))
    elif file_column not in rows.columns:
        raise ValueError(f"rows lack {file_column!r} and no source_file was given")
    return rows.withColumn(loaded_column, instant)
