"""Approximate reports against exact brute-force answers."""

import bisect

from pyspark.sql import functions as F

from medallion.plans import model_jobs


def test_distinct_trip_estimate_within_five_percent(spark, odd_tables):
    est = {r["_source_period"]: (r["rows"], r["distinct_trips_est"]) for r in model_jobs.approx_distinct_trips_by_period(spark, odd_tables).collect()}
    conformed = model_jobs.conform_trips(spark, odd_tables)
    exact = {r["_source_period"]: (r["rows"], r["d"]) for r in conformed.groupBy("_source_period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for period, (rows, d) in exact.items():
        assert est[period][0] == rows
        assert abs(est[period][1] - d) <= 0.05 * d


def test_duration_quantiles_within_one_percent_rank(spark, small_tables):
    got = {r["pickup_borough"]: r for r in model_jobs.approx_duration_quantiles_by_borough(spark, small_tables).collect()}
    fact = model_jobs.fct_trips(spark, small_tables)
    zones = model_jobs.dim_location(spark, small_tables).select(F.col("location_key").alias("pickup_location_key"), "borough")
    values = {}
    for r in fact.join(zones, "pickup_location_key").select("borough", F.col("trip_duration_minutes").cast("double").alias("m")).collect():
        values.setdefault(r["borough"], []).append(r["m"])
    assert got.keys() == values.keys()
    for borough, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[borough]["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[borough][col]
            assert v in vals
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            target = q * n
            nearest = min(abs(rank - target) for rank in (lo, hi)) if not lo <= target <= hi else 0
            assert nearest <= 0.01 * n + 1
