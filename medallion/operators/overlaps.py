"""How many intervals are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """day, peak (most intervals under way at one moment of it) and peak_at (the first such moment).

    An interval includes its start but not its end.  It counts on each day it touches,
    from midnight if it began earlier.  Empty intervals, and those without a start or an
    end, are left out.

    Starts and ends are summed by moment, then by minute.  Running sums over the minutes
    of a day say how many intervals enter each minute, and running sums within minutes
    give the rest.  So no interval meets another, and no task orders a whole day's events.
    """
    first, past = F.to_date(start), F.to_date(F.col(end) - F.expr("INTERVAL '0.000001' SECOND"))
    touched = intervals.where(F.col(start) < F.col(end)).select(
        F.col(start).alias("start"), F.col(end).alias("end"), F.explode(F.sequence(first, past)).alias("day")
    )
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    begun = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    ended = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    events = touched.select("day", F.inline(F.when(F.col("end") < next_midnight, F.array(begun, ended)).otherwise(F.array(begun))))
    moments = events.groupBy("day", "at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    entering = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    entering = entering.select("day", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("entering"))
    within = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    under_way = moments.withColumn("within", within).join(entering, ["day", "minute"])
    best = F.min(F.struct((-F.col("entering") - F.col("within")).alias("n"), "at"))
    return under_way.groupBy("day").agg(best.alias("best")).select("day", (-F.col("best.n")).cast("long").alias("peak"), F.col("best.at").alias("peak_at"))
