"""Joins against small lookup tables, broadcast only behind a size check.

Catalogs (zones, vendors, codes) have a few hundred rows, but nothing in the
plan proves that, so :func:`measure_rows` counts them once (one job for all of
them) and :func:`bounded_broadcast` adds the broadcast hint only when the count
is under the limit.  Above it the join stays a regular shuffle join, which
adaptive execution may still convert at run time.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup we broadcast: a few MB even with wide rows.
BROADCAST_MAX_ROWS = 200_000


def measure_rows(tables: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Rows and distinct first-column keys of several tables, in a single job."""
    if not tables:
        return {}
    parts = [
        df.select(F.lit(name).alias("t"), F.col(df.columns[0]).cast("string").alias("k")) for name, df in tables.items()
    ]
    counted = (
        reduce(lambda a, b: a.unionByName(b), parts)
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("k").alias("keys"))
        .collect()
    )
    found = {row["t"]: (row["n"], row["keys"]) for row in counted}
    return {name: found.get(name, (0, 0)) for name in tables}


def bounded_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``rows`` (a measured count) is within bounds."""
    return F.broadcast(df) if rows <= max_rows else df


def with_membership(df: DataFrame, key: Column, keys: DataFrame, flag: str, unique: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` occurs in the one-column ``keys``.

    Unless ``unique`` says the keys were measured distinct, they are
    de-duplicated first so a repeated catalog key can never multiply rows.
    NULL keys never match.
    """
    probe = f"__{flag}_probe"
    probe_keys = keys.select(keys.columns[0])
    if not unique:
        probe_keys = probe_keys.distinct()
    joined = df.join(probe_keys.toDF(probe), key == F.col(probe), "left")
    return joined.withColumn(flag, F.col(probe).isNotNull()).drop(probe)


def conform_code(df: DataFrame, column: str, keys: DataFrame, unknown: int, unique: bool = False) -> DataFrame:
    """Replace codes missing from ``keys`` (NULL included) by ``unknown``."""
    flag = f"__{column}_known"
    out = with_membership(df, F.col(column), keys, flag, unique)
    conformed = F.when(F.col(flag), F.col(column)).otherwise(F.lit(unknown)).cast(df.schema[column].dataType)
    return out.withColumn(column, conformed).drop(flag)
