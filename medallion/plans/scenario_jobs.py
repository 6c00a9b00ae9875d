"""Jobs that run the warehouse on storage: loads, incremental builds, reruns.

Each job creates a fresh warehouse folder under the shared root, seeds its
landing table from the delivered landing rows, and then runs the operations
in order.  The two newly delivered monthly files are the corrected 2025-02
file (``trip_drop_legacy``, older column naming and types) and the late
2026-08 file (``trip_drop_current``, newer types and an extra column).  All
loads use one fixed load instant so reruns compare equal.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.operators.dedup import with_place
from medallion.operators.incremental import incremental_slice, stale_periods as stale_period_list
from medallion.operators.sinks import overwrite_table, read_table, replace_partitions
from medallion.plans import silver
from medallion.plans.inputs import Catalogs, TripInputs, read_table as read_input
from medallion.plans.pipeline import build_all, check_layers, refresh, transform_and_test as run_transform
from medallion.plans.published import publish, published_objects
from medallion.plans.trip_schema import (
    CATALOG_SCHEMAS,
    LANDING_BUSINESS,
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    STAGED_COLUMNS,
    TRIP_FILE_TEMPLATE,
)
from medallion.plans.warehouse import Warehouse
from medallion.sources.drift import drift_report, scan_by_name
from medallion.sources.lineage import load_lineage

# The load instant of the scenario loads.
LOAD_INSTANT = dt.datetime(2027, 1, 5, 3, 0, 0, tzinfo=dt.timezone.utc)
# Delivered monthly files: period -> table holding the file's contents.
DELIVERED_FILES = {"2025-02": "trip_drop_legacy", "2026-08": "trip_drop_current"}


def delivered(folder: str, periods: list[str] | None = None) -> dict[str, str]:
    """Period -> location of the delivered file for that period."""
    chosen = DELIVERED_FILES if periods is None else {p: DELIVERED_FILES[p] for p in periods if p in DELIVERED_FILES}
    return {p: f"{folder.rstrip('/')}/{t}.parquet" for p, t in chosen.items()}


def named_files(folder: str) -> dict[str, str]:
    """Landing-relative file name -> location of each delivered file."""
    return {TRIP_FILE_TEMPLATE.format(period=p): loc for p, loc in delivered(folder).items()}


def new_warehouse(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, TripInputs]:
    """A fresh warehouse that holds the delivered landing rows and catalogs."""
    inputs = TripInputs.read(spark, folder)
    wh = Warehouse.create(spark, label)
    wh.create_landing(inputs.landing)
    wh.write_seeds({n: inputs.catalogs[n] for n in CATALOG_SCHEMAS})
    return wh, inputs


def _deliver_seeds(wh: Warehouse, folder: str) -> None:
    wh.write_seeds({n: Catalogs.typed_table(n, read_input(wh.spark, folder, n)) for n in CATALOG_SCHEMAS})


def _full_build(wh: Warehouse) -> None:
    catalogs = wh.catalogs()
    wh.build_staged(catalogs, full_refresh=True)
    wh.build_fact(full_refresh=True)


def _incremental_build(wh: Warehouse) -> tuple[list, list]:
    catalogs = wh.catalogs()
    return wh.build_staged(catalogs), wh.build_fact()


# Loads --------------------------------------------------------------------


def ingest_month(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table after loading the corrected 2025-02 file."""
    wh, _ = new_warehouse(spark, folder, "ingest-month")
    wh.ingest_month("2025-02", delivered(folder)["2025-02"], LOAD_INSTANT)
    return wh.landing()


REQUESTED_PERIODS = ["2025-02", "2026-08", "2026-09", "2025-13", "2026-8"]
BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


def backfill_months(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested period: refused, missing or loaded with its landing rows."""
    wh, _ = new_warehouse(spark, folder, "backfill")
    report = wh.backfill(REQUESTED_PERIODS, delivered(folder), LOAD_INSTANT)
    return spark.createDataFrame(report, BACKFILL_SCHEMA)


def scan_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both delivered files read by name onto the landing business schema."""
    return scan_by_name(spark, named_files(folder), LANDING_BUSINESS, source_column=None)


def load_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both delivered files scanned and stamped with file and load instant."""
    return load_lineage(scan_by_name(spark, named_files(folder), LANDING_BUSINESS), LOAD_INSTANT)


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("file_column", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("landing_type", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each delivered file's columns map onto the landing schema."""
    rows = []
    for table in DELIVERED_FILES.values():
        schema = read_input(spark, folder, table).schema
        rows += drift_report(table, schema, LANDING_BUSINESS)
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def replace_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table after replacing both delivered files' rows (twice)."""
    wh, _ = new_warehouse(spark, folder, "replace-by-file")
    batch = load_lineage(scan_by_name(spark, named_files(folder), LANDING_BUSINESS), LOAD_INSTANT)
    wh.replace_files(batch)
    wh.replace_files(batch)
    return wh.landing()


CATALOG_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("catalog", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("key_nulls", T.LongType()),
        T.StructField("key_repeats", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def load_seed_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five catalogs with declared types and check their keys."""
    wh = Warehouse.create(spark, "seeds")
    _deliver_seeds(wh, folder)
    parts = []
    for name in CATALOG_SCHEMAS:
        df = wh.seed(name)
        key = F.col(df.columns[0])
        per_key = df.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.lit(name).alias("catalog"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("key_nulls"),
                F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).cast("long").alias("key_repeats"),
            )
        )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("passed", (F.col("key_nulls") == 0) & (F.col("key_repeats") == 0))


# Incremental builds ---------------------------------------------------------


def stale_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of the landing table, after both loads, newer than staged."""
    wh, _ = new_warehouse(spark, folder, "stale-periods")
    wh.build_staged(wh.catalogs(), full_refresh=True)
    wh.backfill(list(DELIVERED_FILES), delivered(folder), LOAD_INSTANT)
    return stale_period_list(wh.bronze_trips(), wh.staged())


def incremental_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the stale periods (never the NULL period)."""
    wh, _ = new_warehouse(spark, folder, "incremental-slice")
    wh.build_staged(wh.catalogs(), full_refresh=True)
    wh.backfill(list(DELIVERED_FILES), delivered(folder), LOAD_INSTANT)
    stale = stale_period_list(wh.bronze_trips(), wh.staged())
    periods = [r[0] for r in stale.select("_source_period").collect()]
    return incremental_slice(wh.bronze_trips(), periods)


def replace_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips with the reloaded periods replaced whole (applied twice)."""
    wh, inputs = new_warehouse(spark, folder, "replace-periods")
    catalogs = wh.catalogs()
    target = wh.path("silver", "target")
    landing = with_place(wh.landing(), silver.PLACE)
    overwrite_table(silver.classify_rejections(silver.conformed_from_landing(landing, catalogs)), target, ["_source_period"], gather=False)
    wh.backfill(list(DELIVERED_FILES), delivered(folder), LOAD_INSTANT)
    loaded = with_place(wh.landing(), silver.PLACE).where(F.col("_source_file").isin(list(named_files(folder))))
    batch = silver.classify_rejections(silver.conformed_from_landing(loaded, catalogs))
    replace_partitions(batch, target, ["_source_period"])
    replace_partitions(batch, target, ["_source_period"])
    return read_table(spark, target).select(*STAGED_COLUMNS)


def build_staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged after a full build, the load of both files and an incremental build."""
    wh, _ = new_warehouse(spark, folder, "staged")
    wh.build_staged(wh.catalogs(), full_refresh=True)
    wh.backfill(list(DELIVERED_FILES), delivered(folder), LOAD_INSTANT)
    wh.build_staged(wh.catalogs())
    return wh.staged()


def build_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after a full build, the load of both files and incremental builds."""
    wh, _ = new_warehouse(spark, folder, "fact")
    _full_build(wh)
    wh.backfill(list(DELIVERED_FILES), delivered(folder), LOAD_INSTANT)
    _incremental_build(wh)
    return wh.fact()


def full_refresh_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Staged after incremental runs and then a full refresh."""
    wh, _ = new_warehouse(spark, folder, "full-refresh")
    _full_build(wh)
    wh.backfill(list(DELIVERED_FILES), delivered(folder), LOAD_INSTANT)
    _incremental_build(wh)
    catalogs = wh.catalogs()
    wh.build_staged(catalogs, full_refresh=True)
    wh.build_fact(full_refresh=True)
    return wh.staged()


def publish_late_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the late 2026-08 file, processed alone."""
    wh, _ = new_warehouse(spark, folder, "late-month")
    _full_build(wh)
    wh.backfill(["2026-08"], delivered(folder), LOAD_INSTANT)
    _incremental_build(wh)
    return wh.fact().where(F.col("_source_period") == "2026-08")


def append_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staged after the model gains pickup_hour and 2025-02 is reloaded."""
    wh, _ = new_warehouse(spark, folder, "new-column")
    wh.build_staged(wh.catalogs(), full_refresh=True)
    wh.ingest_month("2025-02", delivered(folder)["2025-02"], LOAD_INSTANT)
    pickup_hour = {"pickup_hour": lambda: F.hour("pickup_datetime").cast("int")}
    wh.build_staged(wh.catalogs(), extra_columns=pickup_hour)
    return wh.staged()


def _period_fingerprints(df: DataFrame) -> DataFrame:
    """Per period: rows and two order-free hash sums of the rows (a multiset digest)."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy("_source_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def _period_files(df: DataFrame) -> DataFrame:
    """Per period: rows and the sorted list of data files holding them."""
    return df.select("_source_period", F.col("_metadata.file_path").alias("f")).groupBy("_source_period").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("f")).alias("files")
    )


def _snapshot(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    """Write a small per-period summary so it survives the next rebuild."""
    path = wh.path("audit", name)
    overwrite_table(df, path)
    return read_table(wh.spark, path)


def rerun_without_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and period: rows before and after a no-change rerun, and rewrites."""
    wh, _ = new_warehouse(spark, folder, "rerun")
    _full_build(wh)
    before = {
        "staged_trips": _snapshot(wh, _period_files(wh.staged()), "staged_before"),
        "fct_trips": _snapshot(wh, _period_files(wh.fact()), "fact_before"),
    }
    _incremental_build(wh)
    after = {"staged_trips": _period_files(wh.staged()), "fct_trips": _period_files(wh.fact())}
    parts = []
    for model in before:
        b, a = before[model].alias("b"), after[model].alias("a")
        joined = b.join(a, F.col("b._source_period").eqNullSafe(F.col("a._source_period")), "full")
        parts.append(
            joined.select(
                F.lit(model).alias("model"),
                F.coalesce("b._source_period", "a._source_period").alias("_source_period"),
                F.col("b.rows").cast("long").alias("rows_before"),
                F.col("a.rows").cast("long").alias("rows_after"),
                (~F.col("b.files").eqNullSafe(F.col("a.files"))).alias("rewritten"),
            )
        )
    return parts[0].unionByName(parts[1])


def reload_corrected_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer and period: whether its rows changed after reloading 2025-02."""
    from medallion.plans.bronze import bronze_trips

    wh, _ = new_warehouse(spark, folder, "reload")
    _full_build(wh)
    layers = {
        "landing": lambda: bronze_trips(wh.landing()).select(*LANDING_COLUMNS, "_source_period"),
        "staged_trips": wh.staged,
        "fct_trips": wh.fact,
    }
    before = {name: _snapshot(wh, _period_fingerprints(make()), f"{name}_before") for name, make in layers.items()}
    wh.ingest_month("2025-02", delivered(folder)["2025-02"], LOAD_INSTANT)
    _incremental_build(wh)
    parts = []
    for name, make in layers.items():
        b, a = before[name].alias("b"), _period_fingerprints(make()).alias("a")
        joined = b.join(a, F.col("b._source_period").eqNullSafe(F.col("a._source_period")), "full")
        same = (
            F.col("b.rows").eqNullSafe(F.col("a.rows"))
            & F.col("b.h1").eqNullSafe(F.col("a.h1"))
            & F.col("b.h2").eqNullSafe(F.col("a.h2"))
        )
        parts.append(
            joined.select(
                F.lit(name).alias("layer"),
                F.coalesce("b._source_period", "a._source_period").alias("_source_period"),
                (~same).alias("changed"),
            )
        )
    return reduce(lambda x, y: x.unionByName(y), parts)


def month_by_month_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Staged after loading each month's file in turn, building after each."""
    wh = Warehouse.create(spark, "replay")
    wh.create_landing()
    _deliver_seeds(wh, folder)
    # Split by file once, so that each month reads its own file only.
    files = wh.path("delivered", "trip_raw")
    overwrite_table(read_input(spark, folder, "trip_raw").select(*LANDING_COLUMNS), files, ["_source_file"])
    rows = read_table(spark, files, LANDING_SCHEMA)
    catalogs = wh.catalogs()
    start, end = dt.date(2025, 1, 1), dt.date(2026, 7, 1)
    month = start
    while month <= end:
        name = TRIP_FILE_TEMPLATE.format(period=month.strftime("%Y-%m"))
        wh.replace_files(rows.where(F.col("_source_file") == name))
        wh.build_staged(catalogs)
        month = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
    return wh.staged()


# Pipeline ---------------------------------------------------------------------


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six dimensions; report rows and distinct keys of each."""
    wh = Warehouse.create(spark, "dimensions")
    _deliver_seeds(wh, folder)
    keys = wh.build_dimensions(wh.catalogs())
    parts = [
        wh.table("gold", name).agg(
            F.lit(name).alias("dimension"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        )
        for name, key in keys.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def quality_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All 91 declared checks over a full build, one row per check."""
    wh, inputs = new_warehouse(spark, folder, "checks")
    tables = build_all(wh, inputs.catalogs.tables)
    return check_layers(wh, tables, report_only=True)


def transform_and_test(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check every model from the landing table; status per model."""
    wh, inputs = new_warehouse(spark, folder, "transform")
    return run_transform(wh, inputs.catalogs.tables, report_only=True)


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the requested months, then build and check every model."""
    wh, inputs = new_warehouse(spark, folder, "end-to-end")
    return refresh(wh, inputs.catalogs.tables, ["2025-02", "2026-08"], delivered(folder), LOAD_INSTANT, report_only=True)


def publish_layer_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Every object a full build published, with its layer and kind."""
    wh, inputs = new_warehouse(spark, folder, "publish")
    build_all(wh, inputs.catalogs.tables)
    # Schemas of this run alone, so that it leaves those of other warehouses as they are.
    prefix = wh.root.rpartition("/")[2].replace("-", "_") + "_"
    publish(wh, prefix)
    return published_objects(wh, prefix)


# Streams ------------------------------------------------------------------


def stream_period_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Per-period rows and latest load instant, maintained by a stream."""
    from medallion.streaming.landing import track_high_water

    wh, _ = new_warehouse(spark, folder, "stream-high-water")
    return track_high_water(spark, wh.landing_path, wh.path("stream", "high_water"), wh.path("stream", "high_water_cp"), 4)


def _stream_classifier(spark: SparkSession, folder: str, label: str):
    from medallion.streaming.classifier import StreamingClassifier

    wh, _ = new_warehouse(spark, folder, label)
    classifier = StreamingClassifier(spark, wh.path("stream", "classify"), wh.catalogs())
    classifier.run(wh.landing_path, wh.path("stream", "classify_cp"), files_per_trigger=4)
    return classifier


def stream_classify_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The staged table kept current by classifying landing rows as they stream in."""
    return _stream_classifier(spark, folder, "stream-classify").staged()


def stream_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rejected-row counts per period and reason from the landing stream."""
    return _stream_classifier(spark, folder, "stream-counts").rejection_counts()
