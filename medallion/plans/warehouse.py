"""The trip warehouse on storage: landing, seeds, bronze, silver and gold.

Layout under one root folder (on the cluster's shared storage):

* ``landing/trip_raw``       -- Parquet partitioned by ``_source_file``: a
  reload replaces exactly its file's partition in one commit.
* ``seeds/<catalog>``        -- the five typed catalogs, rebuilt whole.
* ``silver/staged_trips``    -- partitioned by ``_source_period``; rebuilt
  incrementally, one whole period at a time.
* ``silver/silver_zones``, ``gold/dim_*`` -- rebuilt whole.
* ``gold/fct_trips``         -- partitioned by ``_source_period``, incremental.

* ``audit/<model>_built_from`` -- what an incremental model was last built from:
  the files of each period, with their rows and loads, and the catalogs' keys.

Bronze models and the valid/rejected splits are views: lazy DataFrames over
the stored tables.  Incremental builds compare what a model was built from with
what there is now; only the list of changed periods reaches the driver, and the rebuild reads only those periods' partitions.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.functions.temporal import VALID_PERIOD, period_from_path
from medallion.operators.dedup import with_place
from medallion.operators.incremental import changed_periods, collect_periods, incremental_slice, period_contents
from medallion.operators.sinks import clear_partitions, gathered, overwrite_table, read_table, replace_partitions, table_exists
from medallion.plans import bronze, gold, silver
from medallion.plans.inputs import Catalogs
from medallion.plans.trip_schema import (
    CATALOG_SCHEMAS,
    FACT_COLUMNS,
    LANDING_BUSINESS,
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    STAGED_COLUMNS,
    TRIP_FILE_TEMPLATE,
    TRIP_KEY_COLUMNS as STANDARDIZED_COLUMNS,
)
from medallion.session import new_run_dir, prepare_session
from medallion.sources.drift import scan_by_name
from medallion.sources.lineage import load_lineage

log = logging.getLogger(__name__)


class InvalidPeriod(ValueError):
    """A requested period is not a YYYY-MM month of this century."""


def validate_period(period: str) -> str:
    if not isinstance(period, str) or not re.match(VALID_PERIOD, period):
        raise InvalidPeriod(f"period {period!r} does not match {VALID_PERIOD}")
    return period


@dataclass
class Warehouse:
    """Tables of one warehouse under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in a fresh folder under the shared root."""
        prepare_session(spark)
        return cls(spark, new_run_dir(spark, label))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # Landing --------------------------------------------------------------

    @property
    def landing_path(self) -> str:
        return self.path("landing", "trip_raw")

    def create_landing(self, initial_rows: DataFrame | None = None) -> bool:
        """Create the landing table if absent (empty, or from ``initial_rows``).

        An existing landing table is never dropped.  Returns whether it was
        created.
        """
        if table_exists(self.spark, self.landing_path):
            return False
        rows = initial_rows if initial_rows is not None else self.spark.createDataFrame([], LANDING_SCHEMA)
        overwrite_table(rows.select(*LANDING_COLUMNS), self.landing_path, ["_source_file"])
        return True

    def landing(self) -> DataFrame:
        return read_table(self.spark, self.landing_path, T.StructType([*LANDING_SCHEMA, *self.adopted_fields()]))

    def adopted_fields(self) -> list[T.StructField]:
        """Source columns that were adopted after the warehouse was made."""
        kept = self.path("schemas", "trip_raw")
        return self.spark.read.parquet(kept).schema.fields if table_exists(self.spark, kept) else []

    def adopted(self) -> list[str]:
        return [field.name for field in self.adopted_fields()]

    def adopt_source_column(self, name: str, data_type: T.DataType) -> None:
        """Keep a newly delivered source column from now on, in the landing table, staged trips and the fact.

        No stored row is rewritten: rows loaded before read NULL.  The column keeps its
        values as delivered and takes no part in the trip key.
        """
        adopted = {field.name.lower(): field for field in self.adopted_fields()}
        if name.lower() in adopted:
            if adopted[name.lower()].dataType != data_type:
                raise ValueError(f"column {name} was adopted with another type")
            return
        taken = {column.lower() for columns in (LANDING_COLUMNS, STANDARDIZED_COLUMNS, STAGED_COLUMNS, FACT_COLUMNS) for column in columns}
        if name.lower() in taken:
            raise ValueError(f"the models already have a column {name}")
        schema = T.StructType([*adopted.values(), T.StructField(name, data_type)])
        overwrite_table(self.spark.createDataFrame([], schema), self.path("schemas", "trip_raw"))

    def replace_files(self, stamped: DataFrame) -> None:
        """Replace, file by file, the landing rows of every file in ``stamped``.

        One commit: rows of files absent from the batch stay; a rerun of the
        same batch leaves the same table.
        """
        held = {column.lower() for column in stamped.columns}
        adopted = [
            F.col(field.name) if field.name.lower() in held else F.lit(None).cast(field.dataType).alias(field.name)
            for field in self.adopted_fields()
        ]
        replace_partitions(stamped.select(*LANDING_COLUMNS, *adopted), self.landing_path, ["_source_file"])

    def ingest_file(self, location: str, name: str, loaded_at: dt.datetime) -> int:
        """Scan one delivered file by column name, stamp it and replace its rows.

        Returns the landing rows the file has after the load.
        """
        rows = scan_by_name(self.spark, {name: location}, T.StructType([*LANDING_BUSINESS, *self.adopted_fields()]))
        if rows.isEmpty():
            clear_partitions(self.spark, self.landing_path, "_source_file", [name])
            return 0
        self.replace_files(load_lineage(rows, loaded_at))
        return self.landing().where(F.col("_source_file") == name).count()

    def quarantine_misnamed_files(self) -> list[str]:
        """Move all rows of files whose names hold no month out of the landing table; returns the files.

        They are kept unchanged in ``landing/quarantine``.  A file is copied before it is
        cleared, and copied anew if the run stopped in between, so no row is lost or
        doubled once a run has ended.
        """
        landing = self.landing()
        misnamed = landing.where(period_from_path(F.col("_source_file")).isNull())
        names = [row[0] for row in misnamed.select("_source_file").distinct().collect()]  # a row for each file
        if names:
            replace_partitions(misnamed, self.path("landing", "quarantine"), ["_source_file"])
            clear_partitions(self.spark, self.landing_path, "_source_file", names)
        return names

    def quarantined(self) -> DataFrame:
        """Landing rows of misnamed files."""
        path, schema = self.path("landing", "quarantine"), self.landing().schema
        return read_table(self.spark, path, schema) if table_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def ingest_month(self, period: str, location: str, loaded_at: dt.datetime) -> int:
        """Load one monthly file; the period is validated before anything is read."""
        validate_period(period)
        return self.ingest_file(location, TRIP_FILE_TEMPLATE.format(period=period), loaded_at)

    def backfill(
        self, periods: Sequence[str], available: Mapping[str, str], loaded_at: dt.datetime
    ) -> list[tuple[str, str, int | None]]:
        """Load requested months; returns (period, status, rows_loaded) per period.

        Every period is validated before any file is read: a malformed one is
        'refused'.  A well-formed period without a delivered file is 'missing'
        (a warning, the others still load); a load that raises is 'failed'.
        """
        statuses: dict[str, str] = {}
        for period in dict.fromkeys(periods):
            try:
                validate_period(period)
                statuses[period] = "pending"
            except InvalidPeriod:
                statuses[period] = "refused"
        report = []
        for period, status in statuses.items():
            if status == "refused":
                report.append((period, "refused", None))
            elif period not in available:
                log.warning("no file delivered for period %s", period)
                report.append((period, "missing", None))
            else:
                try:
                    report.append((period, "loaded", self.ingest_month(period, available[period], loaded_at)))
                except Exception:
                    log.exception("loading period %s failed", period)
                    report.append((period, "failed", None))
        return report

    def load_audit(self) -> DataFrame:
        from medallion.plans.reports import load_audit

        return load_audit(self.landing())

    # Seeds and bronze -----------------------------------------------------

    def write_seeds(self, catalogs: Mapping[str, DataFrame]) -> None:
        """Store each catalog with its declared types, rebuilt whole."""
        for name, df in catalogs.items():
            overwrite_table(df, self.path("seeds", name))

    def seed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path("seeds", name), CATALOG_SCHEMAS[name])

    def catalogs(self) -> Catalogs:
        return Catalogs.from_tables({name: self.seed(name) for name in CATALOG_SCHEMAS})

    def bronze_trips(self) -> DataFrame:
        return bronze.bronze_trips(self.landing())

    # Silver ---------------------------------------------------------------

    @property
    def staged_path(self) -> str:
        return self.path("silver", "staged_trips")

    def staged(self) -> DataFrame:
        return self._incremental("staged_trips", self.staged_path, STAGED_COLUMNS)

    def _incremental(self, name: str, path: str, columns: Sequence[str]) -> DataFrame:
        """An incremental table with all columns it ever gained; parts written before read NULL there."""
        kept = self.path("schemas", name)
        schema = self.spark.read.parquet(kept if table_exists(self.spark, kept) else path).schema
        adopted = [field for field in self.adopted_fields() if field.name not in schema.names]
        df = read_table(self.spark, path, T.StructType([*schema, *adopted]))
        return df.select(*columns, *(c for c in df.columns if c not in columns))

    def _with_columns(self, name: str, df: DataFrame, extra: Mapping[str, Callable[[], Column]] | None) -> DataFrame:
        """Add the extra columns, and keep the table's schema (as an empty table) for later reads."""
        if not extra:
            return df
        df = df.withColumns({column: make() for column, make in extra.items()})
        kept = self.path("schemas", name)
        if table_exists(self.spark, kept):
            earlier = self.spark.read.parquet(kept).schema
            gained = [field for field in df.schema if field.name not in earlier.names]
            schema = T.StructType([*earlier, *gained])
        else:
            schema = df.schema
        overwrite_table(self.spark.createDataFrame([], schema), kept)
        return df

    def valid(self) -> DataFrame:
        return silver.valid_trips(self.staged(), self.adopted())

    def rejected(self) -> DataFrame:
        return silver.rejected_trips(self.staged(), self.adopted())

    def build_staged(
        self,
        catalogs: Catalogs,
        full_refresh: bool = False,
        within_period: bool = False,
        extra_columns: Mapping[str, Callable[[], Column]] | None = None,
    ) -> list[str | None]:
        """Build the staged table; returns the periods it replaced.

        A first build, a full refresh or a change of the catalogs' keys classifies the
        whole landing table and overwrites the staged one.  Otherwise only periods whose
        files changed are rebuilt, each classified from its own landing rows and replaced
        whole, or emptied when no landing row is left.  Rows with a NULL period are never
        selected then and stay as they are.
        """
        source, build = self.bronze_trips(), uuid.uuid4().hex
        now = self._note("staged_trips_now", period_contents(source).withColumn("catalogs", F.lit(catalogs.digest())))
        seen = self._built_from("staged_trips")
        known = table_exists(self.spark, self.staged_path) and seen is not None
        if full_refresh or not known or not seen.join(now.select("catalogs").limit(1), "catalogs", "left_anti").isEmpty():
            batch = self._classify(source, catalogs, within_period, extra_columns)
            overwrite_table(batch, self.staged_path, ["_source_period"], gather=False)
            self._note("staged_trips_built_from", now.withColumns({"build": F.lit(build), "full_build": F.lit(build)}))
            return collect_periods(now)
        gone, periods = self._changed(now, seen.select(now.columns))
        clear_partitions(self.spark, self.staged_path, "_source_period", gone)
        if periods:
            # The period is a function of the file path, the landing partition
            # column, so this filter prunes landing partitions.
            wanted = source.where(period_from_path(F.col("_source_file")).isin(periods))
            batch = self._classify(incremental_slice(wanted, periods), catalogs, within_period, extra_columns)
            replace_partitions(batch, self.staged_path, ["_source_period"], gather=False)
        if gone or periods:
            builds = seen.groupBy("_source_period").agg(F.first("build").alias("build"))
            replaced = F.col("_source_period").isin(periods)
            full = seen.select("full_build").first()
            noted = now.join(builds, "_source_period", "left").withColumns(
                {"build": F.when(replaced, F.lit(build)).otherwise(F.col("build")), "full_build": F.lit(full[0] if full else build)}
            )
            self._note("staged_trips_noted", noted)
            self._note("staged_trips_built_from", self.table("audit", "staged_trips_noted"))
        return gone + periods

    def _note(self, name: str, df: DataFrame) -> DataFrame:
        """Store a small table about a build; it has a few rows for each source file at most."""
        overwrite_table(df.coalesce(1), self.path("audit", name))
        return self.table("audit", name)

    def _built_from(self, model: str) -> DataFrame | None:
        path = self.path("audit", f"{model}_built_from")
        return read_table(self.spark, path) if table_exists(self.spark, path) else None

    @staticmethod
    def _changed(now: DataFrame, seen: DataFrame) -> tuple[list[str], list[str]]:
        """Periods that are gone, and those that are new or different."""
        rows = changed_periods(now, seen).collect()  # a row for each month at most
        return tuple(sorted(row["_source_period"] for row in rows if row["is_left"] == left) for left in (False, True))

    def _classify(self, source, catalogs, within_period, extra_columns) -> DataFrame:
        adopted = self.adopted()
        kept = [*adopted, silver.PLACE]
        conformed = silver.conform_trips(silver.standardize_trips(with_place(source, silver.PLACE), kept), catalogs, kept)
        # Landing files hold one period each, so only rows that were moved are gathered by period.
        staged = silver.classify_rejections(
            conformed, within_period, adopted, gather=lambda rows: gathered(rows, ["_source_period"])
        )
        return self._with_columns("staged_trips", staged, extra_columns)

    # Gold -----------------------------------------------------------------

    @property
    def fact_path(self) -> str:
        return self.path("gold", "fct_trips")

    def fact(self) -> DataFrame:
        return self._incremental("fct_trips", self.fact_path, FACT_COLUMNS)

    def build_fact(
        self, full_refresh: bool = False, extra_columns: Mapping[str, Callable[[], Column]] | None = None
    ) -> list[str | None]:
        """Build the fact from valid staged rows; returns the periods replaced.

        Only periods that the staged table replaced since are rebuilt, unless the whole
        of it was.  ``extra_columns`` are computed from the fact's own columns.
        """
        valid, now, seen = self.valid(), self._built_from("staged_trips"), self._built_from("fct_trips")
        known = table_exists(self.spark, self.fact_path) and now is not None and seen is not None
        if full_refresh or not known or not now.join(seen.select("full_build").distinct(), "full_build", "left_anti").isEmpty():
            batch = self._with_columns("fct_trips", gold.fct_trips(valid, self.adopted()), extra_columns)
            overwrite_table(batch, self.fact_path, ["_source_period"], gather=False)
            replaced = collect_periods(self.fact().select("_source_period"))
        else:
            builds = ["_source_period", "build"]
            gone, periods = self._changed(now.select(builds).distinct(), seen.select(builds).distinct())
            fresh = incremental_slice(valid, periods)
            left = set(collect_periods(fresh)) if periods else set()
            emptied = [period for period in periods if period not in left]
            clear_partitions(self.spark, self.fact_path, "_source_period", gone + emptied)
            if left:
                batch = self._with_columns("fct_trips", gold.fct_trips(fresh, self.adopted()), extra_columns)
                replace_partitions(batch, self.fact_path, ["_source_period"], gather=False)
            replaced = gone + periods
        if now is not None and replaced:
            self._note("fct_trips_built_from", now)
        return replaced

    def build_dimensions(self, catalogs: Catalogs) -> dict[str, str]:
        """Write the six dimensions and the cleaned zones, each rebuilt whole."""
        zones = silver.silver_zones(catalogs["zone_catalog"])
        overwrite_table(zones, self.path("silver", "silver_zones"))
        dims = {
            "dim_date": (gold.dim_date(catalogs["holiday_calendar"]), "date_key"),
            "dim_time": (gold.dim_time(self.spark), "time_key"),
            "dim_location": (gold.dim_location(self.table("silver", "silver_zones")), "location_key"),
            "dim_vendor": (gold.code_dimension(catalogs["taxi_vendors"], "vendor"), "vendor_key"),
            "dim_rate_code": (gold.code_dimension(catalogs["rate_codes"], "rate_code"), "rate_code_key"),
            "dim_payment_type": (gold.code_dimension(catalogs["payment_types"], "payment_type"), "payment_type_key"),
        }
        for name, (df, _) in dims.items():
            overwrite_table(df, self.path("gold", name))
        return {name: key for name, (_, key) in dims.items()}

    def table(self, layer: str, name: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, name))

    def keep(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Store the current rows of a DataFrame, so that later builds don't change them."""
        overwrite_table(df, self.path(layer, name))
        return self.table(layer, name)

    def write_table(self, df: DataFrame, layer: str, name: str) -> None:
        """Publish a table rebuilt whole."""
        overwrite_table(df, self.path(layer, name))
