"""The warehouse's models by name: one schema per layer, one view per model.

Stored tables are published as views of their folders.  Bronze models and the
split of the staged trips store nothing and are views of other views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from medallion.functions.temporal import PERIOD_IN_PATH
from medallion.operators.sinks import read_table, table_exists
from medallion.plans.trip_schema import CATALOG_SCHEMAS, STAGED_COLUMNS, VALID_COLUMNS, ZONE_SOURCE_FILE
from medallion.plans.warehouse import Warehouse

STORED = {
    "landing": ["trip_raw"],
    "seeds": list(CATALOG_SCHEMAS),
    "silver": ["staged_trips", "silver_zones"],
    "gold": ["dim_date", "dim_time", "dim_location", "dim_vendor", "dim_rate_code", "dim_payment_type", "fct_trips"],
}
LAYERS = ("landing", "seeds", "bronze", "silver", "gold")


def publish(warehouse: Warehouse, prefix: str = "") -> None:
    """Create or replace a view for each model, in the schemas ``<prefix><layer>``.

    The landing table is created if absent.  A model that isn't stored yet, and
    what reads it, gets no view.
    """
    spark = warehouse.spark
    warehouse.create_landing()
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}{layer}` LOCATION '{warehouse.root}/{layer}'")

    def view(layer: str, name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW `{prefix}{layer}`.{name} AS {query}")

    found = {name for layer, names in STORED.items() for name in names if table_exists(spark, warehouse.path(layer, name))}
    grown = ("staged_trips", "fct_trips") if warehouse.adopted() else ()
    for layer, names in STORED.items():
        for name in found.intersection(names):
            # A table that gained columns has older files without them.
            merged = " WITH ('mergeSchema' = 'true')" if table_exists(spark, warehouse.path("schemas", name)) or name in grown else ""
            view(layer, name, f"SELECT * FROM parquet.`{warehouse.path(layer, name)}`{merged}")
    view("bronze", "bronze_trips", f"SELECT *, regexp_substr(_source_file, '{PERIOD_IN_PATH}') AS _source_period FROM `{prefix}landing`.trip_raw")
    if "zone_catalog" in found:
        view("bronze", "bronze_zones", f"SELECT *, '{ZONE_SOURCE_FILE}' AS _source_file FROM `{prefix}seeds`.zone_catalog")
    if "staged_trips" in found:
        held = spark.table(f"`{prefix}silver`.staged_trips").columns
        adopted = [name for name in warehouse.adopted() if name in held]
        for name, columns, test in (("valid_trips", VALID_COLUMNS + adopted, "NULL"), ("rejected_trips", STAGED_COLUMNS + adopted, "NOT NULL")):
            view("silver", name, f"SELECT {', '.join(columns)} FROM `{prefix}silver`.staged_trips WHERE rejection_reason IS {test}")


def published_objects(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """layer, object and kind of each view found in the schemas ``<prefix><layer>``.

    The kind follows from storage: 'incremental' for a folder with a part for each
    period, 'table' for any other folder, 'view' where nothing is stored.
    """
    spark, rows = warehouse.spark, []
    for layer in LAYERS:
        for name in sorted(row["viewName"] for row in spark.sql(f"SHOW VIEWS IN `{prefix}{layer}`").collect() if not row["isTemporary"]):
            path, kind = warehouse.path(layer, name), "view"
            if table_exists(spark, path):
                file = read_table(spark, path).select("_metadata.file_path").first()
                kind = "incremental" if file and "/_source_period=" in file[0] else "table"
            rows.append((layer, name, kind))
    return spark.createDataFrame(rows, "layer string, object string, kind string")
