"""Bronze: landed rows exposed unchanged, plus the period of their file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.temporal import period_from_path
from medallion.plans.trip_schema import BRONZE_COLUMNS, ZONE_SOURCE_FILE


def bronze_trips(landing: DataFrame) -> DataFrame:
    """Every landed row with ``_source_period`` taken from its file path.

    The period is the first YYYY-MM in the path, or NULL when the path holds
    none; it is not checked for being a real month.  Columns that the landing
    table gained come last.
    """
    gained = [name for name in landing.columns if name not in BRONZE_COLUMNS]
    return landing.withColumn("_source_period", period_from_path(F.col("_source_file"))).select(*BRONZE_COLUMNS, *gained)


def bronze_zones(zone_catalog: DataFrame) -> DataFrame:
    """The zone catalog as stored, with a constant source-file label."""
    return zone_catalog.select(
        "location_id", "borough", "zone", "service_zone", F.lit(ZONE_SOURCE_FILE).alias("_source_file")
    )
