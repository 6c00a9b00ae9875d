"""Models by name, runs that fail on failed checks, and columns that a table gains."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medallion.operators.quality import ChecksFailed
from medallion.plans.inputs import read_catalogs, read_landing
from medallion.plans.pipeline import transform_and_test
from medallion.plans.published import publish, published_objects
from medallion.plans.warehouse import Warehouse

WHEN = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _warehouse(spark, folder, files="2025-0[23]"):
    warehouse = Warehouse.create(spark)
    warehouse.create_landing(read_landing(spark, folder).where(F.col("_source_file").rlike(files)))
    return warehouse, read_catalogs(spark, folder)


def test_models_can_be_read_by_layer_and_name(spark, small_tables):
    warehouse, catalogs = _warehouse(spark, small_tables)
    warehouse.write_seeds(catalogs.tables)
    warehouse.build_staged(catalogs)
    publish(warehouse, "named_")
    found = {(r["layer"], r["object"]): r["kind"] for r in published_objects(warehouse, "named_").collect()}
    assert found["landing", "trip_raw"] == found["seeds", "rate_codes"] == "table"
    assert found["silver", "staged_trips"] == "incremental"
    assert found["bronze", "bronze_trips"] == found["silver", "valid_trips"] == "view"
    assert ("gold", "fct_trips") not in found
    for name, rows in (("bronze.bronze_trips", warehouse.bronze_trips()), ("silver.valid_trips", warehouse.valid()), ("silver.rejected_trips", warehouse.rejected())):
        view = spark.table("named_" + name)
        assert set(view.columns) == set(rows.columns)
        assert view.select(rows.columns).exceptAll(rows).isEmpty() and rows.count() == view.count()
    spark.sql("DROP VIEW named_silver.valid_trips")
    assert ("silver", "valid_trips") not in {(r["layer"], r["object"]) for r in published_objects(warehouse, "named_").collect()}


def test_a_failed_check_fails_the_run_after_its_report(spark, small_tables):
    warehouse, catalogs = _warehouse(spark, small_tables, "latest")
    with pytest.raises(ChecksFailed, match="bronze_trips|trip_raw"):
        transform_and_test(warehouse, catalogs.tables)
    report = {r["model"]: r["status"] for r in warehouse.table("audit", "build_report").collect()}
    assert report["bronze_trips"] == "failed" and report["fct_trips"] == "skipped" and report["dim_date"] == "built"


def test_the_fact_keeps_a_gained_column(spark, small_tables):
    warehouse, catalogs = _warehouse(spark, small_tables)
    warehouse.build_staged(catalogs)
    warehouse.build_fact()
    march = read_landing(spark, small_tables).where("_source_file like '%2025-03%'")
    warehouse.replace_files(march.withColumn("_loaded_at", F.lit(WHEN)))
    warehouse.build_staged(catalogs)
    assert warehouse.build_fact(extra_columns={"pickup_hour": lambda: F.hour("pickup_datetime")}) == ["2025-03"]
    filled = warehouse.fact().groupBy("_source_period").agg(F.count("pickup_hour").alias("n"), F.count("*").alias("rows"))
    got = {r["_source_period"]: (r["n"], r["rows"]) for r in filled.collect()}
    assert got["2025-02"][0] == 0 < got["2025-02"][1] and got["2025-03"][0] == got["2025-03"][1] > 0
