"""Jobs for what changes in a running warehouse: new columns, corrected and misnamed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.operators.differences import version_differences
from medallion.operators.overlaps import daily_peaks
from medallion.plans import silver
from medallion.plans.inputs import read_landing
from medallion.plans.model_jobs import fct_trips
from medallion.plans.pipeline import transform_and_test
from medallion.plans.scenario_jobs import LOAD_INSTANT, delivered, new_warehouse
from medallion.plans.trip_schema import LANDING_BUSINESS, TRIP_FILE_TEMPLATE, TRIP_KEY_COLUMNS
from medallion.sources.drift import scan_by_name
from medallion.sources.lineage import load_lineage


def adopt_source_column(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after meter_firmware was adopted and the first month that delivers it was loaded.

    Only that month is written; trips of earlier months read NULL.
    """
    wh, _ = new_warehouse(spark, folder, "adopted-column")
    catalogs = wh.catalogs()
    wh.build_staged(catalogs)
    wh.build_fact()
    wh.adopt_source_column("meter_firmware", T.StringType())
    wh.ingest_month("2026-08", delivered(folder)["2026-08"], LOAD_INSTANT)
    wh.build_staged(catalogs)
    wh.build_fact()
    return wh.fact()


def preview_month_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that the corrected 2025-02 file would add, withdraw or correct; nothing is loaded."""
    name = TRIP_FILE_TEMPLATE.format(period="2025-02")
    held = read_landing(spark, folder).where(F.col("_source_file") == name)
    new = load_lineage(scan_by_name(spark, {name: delivered(folder)["2025-02"]}, LANDING_BUSINESS), LOAD_INSTANT)
    before, after = (silver.standardize_trips(silver.bronze_trips(rows)).select(*TRIP_KEY_COLUMNS) for rows in (held, new))
    keys = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    return version_differences(before, after, keys, "total_amount")


def withdraw_misnamed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each model after files whose names hold no month were moved into quarantine."""
    wh, inputs = new_warehouse(spark, folder, "misnamed")
    wh.quarantine_misnamed_files()
    return transform_and_test(wh, inputs.catalogs.tables, report_only=True)


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """For each day, the most trips under way at the same moment, and when that was first reached."""
    peaks = daily_peaks(fct_trips(spark, folder), "pickup_datetime", "dropoff_datetime")
    return peaks.select("day", F.col("peak").alias("peak_trips"), "peak_at")
