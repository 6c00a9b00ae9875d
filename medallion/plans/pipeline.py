"""The build-and-test pipeline over a :class:`Warehouse`.

Models are built in dependency order.  After each model its declared checks
run (one small job per model; only failure counts reach the driver).  A model
whose checks fail is reported 'failed' and every model downstream of it is
'skipped' and not written, so bad data never reaches a published table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from medallion.operators.quality import Check, ChecksFailed, raise_on_failures, run_checks
from medallion.operators.sinks import overwrite_table, read_table
from medallion.plans import bronze, gold, silver
from medallion.plans.checks import declared_checks
from medallion.plans.inputs import Catalogs
from medallion.plans.trip_schema import CATALOG_SCHEMAS
from medallion.plans.warehouse import Warehouse

# Model -> models it reads; catalogs read their delivered tables.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "zone_catalog": (),
    "taxi_vendors": (),
    "rate_codes": (),
    "payment_types": (),
    "holiday_calendar": (),
    "bronze_trips": (),
    "bronze_zones": ("zone_catalog",),
    "silver_zones": ("bronze_zones",),
    "staged_trips": ("bronze_trips", "zone_catalog", "taxi_vendors", "rate_codes", "payment_types"),
    "valid_trips": ("staged_trips",),
    "rejected_trips": ("staged_trips",),
    "dim_date": ("holiday_calendar",),
    "dim_time": (),
    "dim_location": ("silver_zones",),
    "dim_vendor": ("taxi_vendors",),
    "dim_rate_code": ("rate_codes",),
    "dim_payment_type": ("payment_types",),
    "fct_trips": ("valid_trips",),
}
# Checks of the landing table gate the bronze model that exposes it.
CHECK_OWNER = {"trip_raw": "bronze_trips"}

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass
class BuildReport:
    statuses: dict[str, tuple[str, int | None]] = field(default_factory=dict)
    check_results: list[tuple] = field(default_factory=list)

    def rows(self) -> list[tuple]:
        return [(m, s, n) for m, (s, n) in self.statuses.items()]


class Pipeline:
    """Builds every model of ``warehouse`` from its landing table and catalogs."""

    def __init__(self, warehouse: Warehouse, delivered_catalogs: Mapping[str, DataFrame], checks: Sequence[Check] | None = None):
        self.wh = warehouse
        self.delivered = delivered_catalogs
        self.checks = list(checks) if checks is not None else declared_checks()
        self.tables: dict[str, DataFrame] = {}
        self.catalogs: Catalogs | None = None

    def _checks_of(self, model: str) -> list[Check]:
        return [c for c in self.checks if CHECK_OWNER.get(c.model, c.model) == model]

    def _build(self, model: str, full_refresh: bool) -> DataFrame:
        wh, t = self.wh, self.tables
        if model in CATALOG_SCHEMAS:
            wh.write_seeds({model: Catalogs.typed_table(model, self.delivered[model])})
            return wh.seed(model)
        if model == "bronze_trips":
            t["trip_raw"] = wh.landing()
            return wh.bronze_trips()
        if model == "bronze_zones":
            return bronze.bronze_zones(t["zone_catalog"])
        if model == "staged_trips":
            self.catalogs = Catalogs.from_tables({n: t[n] for n in CATALOG_SCHEMAS if n in t})
            wh.build_staged(self.catalogs, full_refresh=full_refresh)
            return wh.staged()
        if model == "valid_trips":
            return wh.valid()
        if model == "rejected_trips":
            return wh.rejected()
        if model == "silver_zones":
            wh.write_table(silver.silver_zones(t["bronze_zones"]), "silver", "silver_zones")
            return wh.table("silver", "silver_zones")
        if model == "dim_date":
            wh.write_table(gold.dim_date(t["holiday_calendar"]), "gold", model)
        elif model == "dim_time":
            wh.write_table(gold.dim_time(wh.spark), "gold", model)
        elif model == "dim_location":
            wh.write_table(gold.dim_location(t["silver_zones"]), "gold", model)
        elif model in ("dim_vendor", "dim_rate_code", "dim_payment_type"):
            catalog = DEPENDENCIES[model][0]
            wh.write_table(gold.code_dimension(t[catalog], model[len("dim_"):]), "gold", model)
        elif model == "fct_trips":
            wh.build_fact(full_refresh=full_refresh)
            return wh.fact()
        else:
            raise ValueError(f"unknown model {model}")
        return wh.table("gold", model)

    def order(self) -> list[str]:
        """Models after all that they, and the checks on them, read."""
        after = {model: list(inputs) for model, inputs in DEPENDENCIES.items()}
        for check in self.checks:
            parent = CHECK_OWNER.get(check.parent, check.parent)
            owner = CHECK_OWNER.get(check.model, check.model)
            if parent in after and owner in after and parent != owner:
                after[owner].append(parent)
        return list(TopologicalSorter(after).static_order())

    def run(self, full_refresh: bool = False) -> BuildReport:
        """Build every model whose inputs were built; its rows are counted in the pass of its checks."""
        report = BuildReport()
        for model in self.order():
            inputs = DEPENDENCIES[model]
            if any(report.statuses.get(i, ("built",))[0] != "built" for i in inputs):
                report.statuses[model] = ("skipped", None)
                continue
            df = self._build(model, full_refresh)
            self.tables[model] = df
            checks = self._checks_of(model)
            # A check against a model that was not built can't pass.
            possible = [check for check in checks if check.parent is None or check.parent in self.tables]
            report.check_results += [(c.model, c.kind, c.target, None, False) for c in checks if c not in possible]
            results = run_checks(self.tables, [Check(model, "rows", "rows"), *possible]).collect()
            checked = [r for r in results if r["kind"] != "rows"]
            report.check_results += [tuple(r) for r in checked]
            (rows,) = (r["failures"] for r in results if r["kind"] == "rows")
            report.statuses[model] = ("built" if len(possible) == len(checks) and all(r["passed"] for r in checked) else "failed", rows)
        return report

    def build_all(self, full_refresh: bool = False) -> dict[str, DataFrame]:
        """Build every model, neither checked nor counted, and return them by name."""
        for model in self.order():
            self.tables[model] = self._build(model, full_refresh)
        return self.tables


def transform_and_test(
    warehouse: Warehouse, delivered_catalogs: Mapping[str, DataFrame], full_refresh: bool = False, report_only: bool = False
) -> DataFrame:
    """Build and check every model; one row per model with status and rows.

    The report is stored as ``audit/build_report``.  Then a failed check fails
    the run, unless ``report_only``.
    """
    report = Pipeline(warehouse, delivered_catalogs).run(full_refresh)
    path = warehouse.path("audit", "build_report")
    overwrite_table(warehouse.spark.createDataFrame(report.rows(), STATUS_SCHEMA).coalesce(1), path)
    failed = [f"{model}.{kind}({target})={n}" for model, kind, target, n, passed in report.check_results if not passed]
    if failed and not report_only:
        raise ChecksFailed(f"{len(failed)} checks failed: {', '.join(failed)}")
    return read_table(warehouse.spark, path, STATUS_SCHEMA)


def build_all(warehouse: Warehouse, delivered_catalogs: Mapping[str, DataFrame], full_refresh: bool = False) -> dict[str, DataFrame]:
    """Build every model without gating and return them by name."""
    return Pipeline(warehouse, delivered_catalogs, checks=[]).build_all(full_refresh)


def check_layers(warehouse: Warehouse, tables: Mapping[str, DataFrame], report_only: bool = False) -> DataFrame:
    """Run all declared checks over built models; one row per check.

    The report is stored as ``audit/check_report``.  Then a failed check fails
    the run, unless ``report_only``.
    """
    path = warehouse.path("audit", "check_report")
    overwrite_table(run_checks(tables, declared_checks()), path)
    results = read_table(warehouse.spark, path)
    return results if report_only else raise_on_failures(results)


def refresh(
    warehouse: Warehouse,
    delivered_catalogs: Mapping[str, DataFrame],
    periods: Sequence[str],
    available: Mapping[str, str],
    loaded_at,
    full_refresh: bool = False,
    report_only: bool = False,
) -> DataFrame:
    """Load the requested months, then build and check every layer.

    Reloading a month replaces its file's landing rows, so running the same
    refresh again (with a later load instant) leaves the same business rows.
    A failed check fails the run after its report is stored, unless ``report_only``.
    """
    warehouse.backfill(periods, available, loaded_at)
    return transform_and_test(warehouse, delivered_catalogs, full_refresh, report_only)
