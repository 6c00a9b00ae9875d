"""Reloads that leave nothing behind, and late deliveries with old dates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from medallion.plans.inputs import read_catalogs, read_landing
from medallion.plans.pipeline import DEPENDENCIES, Pipeline
from medallion.plans.warehouse import Warehouse

WHEN = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _warehouse(spark, folder):
    warehouse = Warehouse.create(spark)
    rows = read_landing(spark, folder).where("_source_file rlike '2025-0[23]'")
    warehouse.create_landing(rows)
    return warehouse, rows


def test_an_empty_reload_clears_the_month_everywhere(spark, small_tables, tmp_path):
    warehouse, rows = _warehouse(spark, small_tables)
    catalogs = read_catalogs(spark, small_tables)
    warehouse.build_staged(catalogs)
    warehouse.build_fact()
    empty = str(tmp_path / "empty")
    rows.drop("_source_file", "_loaded_at").limit(0).write.parquet(empty)
    assert warehouse.ingest_month("2025-02", empty, WHEN) == 0
    assert warehouse.build_staged(catalogs) == ["2025-02"]
    assert warehouse.build_fact() == ["2025-02"]
    for table in (warehouse.staged(), warehouse.fact()):
        assert [row[0] for row in table.select("_source_period").distinct().collect()] == ["2025-03"]
    assert warehouse.build_staged(catalogs) == warehouse.build_fact() == []


def test_models_are_built_after_what_their_checks_read(spark, small_tables):
    order = Pipeline(None, {}).order()
    assert set(order) == set(DEPENDENCIES)
    assert order.index("silver_zones") < order.index("valid_trips")


def test_a_month_is_written_as_one_file(spark, small_tables):
    warehouse, rows = _warehouse(spark, small_tables)
    warehouse.replace_files(rows.repartition(7))
    assert warehouse.landing().select(F.input_file_name()).distinct().count() == rows.select("_source_file").distinct().count()
