"""CSV catalogs with declared types, drift scans, and ordered reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from medallion.plans import model_jobs, scenario_jobs
from medallion.session import new_run_dir, local_path
from medallion.sources.catalogs import read_csv_catalog
from medallion.sources.drift import drift_report, scan_by_name

CODES = T.StructType([T.StructField("vendor_id", T.IntegerType()), T.StructField("vendor_name", T.StringType())])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)


def test_csv_catalog_keeps_labels_and_rejects_bad_types(spark):
    folder = local_path(new_run_dir(spark, "csv-test"))
    # Made-up catalog rows for the test.
    _write(f"{folder}/good/vendors.csv", "vendor_id,vendor_name\n1, Padded Name \n99,Unknown\n")
    rows = read_csv_catalog(spark, f"{folder}/good", CODES).collect()
    assert [(r["vendor_id"], r["vendor_name"]) for r in rows] == [(1, " Padded Name "), (99, "Unknown")]
    _write(f"{folder}/bad/vendors.csv", "vendor_id,vendor_name\nseven,Broken\n")
    with pytest.raises(Exception):
        read_csv_catalog(spark, f"{folder}/bad", CODES).collect()


def test_drifted_files_scan_onto_one_schema(spark):
    folder = local_path(new_run_dir(spark, "drift-test"))
    # Two made-up files: upper-case names with int codes, then an extra column.
    spark.createDataFrame([(1, 2.5)], "VendorID int, Trip_Distance double").write.parquet(f"{folder}/a")
    spark.createDataFrame([(7, 3.0, "x")], "vendorid bigint, trip_distance double, firmware string").write.parquet(f"{folder}/b")
    target = T.StructType([T.StructField("vendorid", T.LongType()), T.StructField("trip_distance", T.DoubleType()),
                           T.StructField("request_source", T.StringType())])
    got = sorted(tuple(r) for r in scan_by_name(spark, {"a.parquet": f"{folder}/a", "b.parquet": f"{folder}/b"}, target).collect())
    assert got == [(1, 2.5, None, "a.parquet"), (7, 3.0, None, "b.parquet")]
    report = {(r[1], r[5]) for r in drift_report("b", spark.read.parquet(f"{folder}/b").schema, target)}
    assert report == {("vendorid", "kept"), ("trip_distance", "kept"), ("request_source", "missing"), ("firmware", "dropped")}


def test_reports_come_ordered(spark, small_tables):
    rows = model_jobs.trips_by_borough_month(spark, small_tables).collect()
    keys = [(r["year_month"], -r["trips"], r["pickup_borough"]) for r in rows]
    assert keys == sorted(keys)
    summary = model_jobs.rejection_summary(spark, small_tables).collect()
    keys = [((r["_source_period"] is not None, r["_source_period"] or ""), -r["rows_rejected"], r["rejection_reason"]) for r in summary]
    assert keys == sorted(keys)


def test_end_to_end_rerun_leaves_same_business_rows(spark, small_tables):
    from collections import Counter

    from medallion.plans.pipeline import refresh

    wh, inputs = scenario_jobs.new_warehouse(spark, small_tables, "rerun-e2e")
    files = scenario_jobs.delivered(small_tables)

    def business():
        return Counter(tuple(r) for r in wh.landing().drop("_loaded_at").collect())

    first = refresh(wh, inputs.catalogs.tables, ["2025-02", "2026-08"], files, dt.datetime(2027, 1, 5, 3), report_only=True).collect()
    landed = business()
    later = dt.datetime(2027, 1, 6, 3)
    second = refresh(wh, inputs.catalogs.tables, ["2025-02", "2026-08"], files, later, report_only=True).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    assert business() == landed


def test_backfill_refuses_bad_periods_before_reading(spark, small_tables):
    wh, _ = scenario_jobs.new_warehouse(spark, small_tables, "refuse")
    report = wh.backfill(["2025-13", "2026-8", "20x5-01"], {"2025-13": "/nonexistent"}, dt.datetime(2027, 1, 5))
    assert [status for _, status, _ in report] == ["refused", "refused", "refused"]
