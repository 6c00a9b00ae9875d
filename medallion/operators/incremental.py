"""Change detection by what periods are made of, or by their high-water marks.

:func:`period_contents` lists the files of each period with their rows and latest
load.  Kept from one build to the next, such lists show every kind of change: newer
loads, and files that were withdrawn or emptied, which leave nothing newer behind.

A target built from a source is stale for a period when the source holds a
load newer than anything the target saw for that period, or when the target
lacks the period.  Only the periods' latest load instants are compared, so
detection costs two small aggregations; only the resulting period list (one
entry per month) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_contents(
    source: DataFrame, period: str = "_source_period", file: str = "_source_file", loaded: str = "_loaded_at"
) -> DataFrame:
    """The files of each period, with their rows and latest load instant."""
    return source.groupBy(period, file).agg(F.count(F.lit(1)).alias("rows"), F.max(loaded).alias("loaded_at"))


def changed_periods(now: DataFrame, seen: DataFrame, period: str = "_source_period") -> DataFrame:
    """period and is_left (whether ``now`` still has it) for each period whose contents differ; never NULL."""
    sides = now.withColumn("__side", F.lit(1)).unionByName(seen.withColumn("__side", F.lit(-1)))
    parts = sides.where(F.col(period).isNotNull()).groupBy(*now.columns).agg(F.sum("__side").alias("__side"), F.max("__side").alias("__now"))
    periods = parts.groupBy(period).agg(F.max(F.col("__side") != 0).alias("changed"), (F.max("__now") > 0).alias("is_left"))
    return periods.where("changed").select(period, "is_left")


def latest_load(df: DataFrame, period: str = "_source_period", loaded: str = "_loaded_at", alias: str = "loaded_at") -> DataFrame:
    """Latest load instant per period (a NULL period is one group)."""
    return df.groupBy(period).agg(F.max(loaded).alias(alias))


def stale_periods(
    source: DataFrame, target: DataFrame | None, period: str = "_source_period", loaded: str = "_loaded_at"
) -> DataFrame:
    """Source periods the target lacks or holds an older load of.

    Returns ``period, source_loaded_at, target_loaded_at``.  Periods match on
    equality, so a NULL source period never finds a target group and is always
    listed; :func:`incremental_slice` in turn never selects NULL periods.
    """
    s = latest_load(source, period, loaded, "source_loaded_at")
    if target is None:
        return s.withColumn("target_loaded_at", F.lit(None).cast("timestamp"))
    t = latest_load(target, period, loaded, "target_loaded_at").withColumnRenamed(period, "__target_period")
    joined = s.join(t, s[period] == t["__target_period"], "left")
    stale = F.col("target_loaded_at").isNull() | (F.col("source_loaded_at") > F.col("target_loaded_at"))
    return joined.where(stale).select(period, "source_loaded_at", "target_loaded_at")


def collect_periods(stale: DataFrame, period: str = "_source_period") -> list[str | None]:
    """The stale period list on the driver; bounded by the number of periods."""
    return [row[0] for row in stale.select(period).distinct().collect()]


def incremental_slice(source: DataFrame, periods: list[str | None], period: str = "_source_period") -> DataFrame:
    """Source rows whose period is one of ``periods``; NULL never matches.

    Filtering with literals lets a period- or file-partitioned source prune
    its partitions at planning time.
    """
    wanted = [p for p in periods if p is not None]
    if not wanted:
        return source.where(F.lit(False))
    return source.where(F.col(period).isin(wanted))
