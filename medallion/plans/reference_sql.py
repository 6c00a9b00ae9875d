"""Reference SQL for the models and reports, as independent checks.

Each ``sql/<name>.sql`` file states one relation in plain SQL over the raw
tables, registered under their table names (``trip_raw``, ``zone_catalog``,
...).  :func:`reference_sql` prefixes a statement with the base relations it
builds on as common table expressions, so any of them runs as one statement
in an embedded SQL engine such as DuckDB.  The tests compare each Spark job
with its statement.  Statements that name ``silver_zones`` read it as a further
table, of zones with cleaned labels.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Base relations in dependency order.
BASES = [
    "bronze_trips",
    "standardized_trips",
    "conformed_trips",
    "early_rejections",
    "staged_trips",
    "valid_trips",
    "dim_date",
    "dim_time",
    "dim_location",
    "fct_trips",
]


def statement(name: str) -> str:
    """The bare SQL of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


LANDING_VERSIONS = ["landing_after_feb", "landing_after_both"]
FEB_FILE = "yellow/yellow_tripdata_2025-02.parquet"
AUG_FILE = "yellow/yellow_tripdata_2026-08.parquet"


def reference_sql(name: str, landing: str | None = None) -> str:
    """``name``'s statement with the base relations that it builds on as CTEs.

    ``landing`` is a query for the landing rows the chain starts from; by
    default the ``trip_raw`` table.  It may use the landing versions after
    the delivered files were loaded (``landing_after_feb``,
    ``landing_after_both``).
    """
    body = statement(name)
    bases = BASES[: BASES.index(name)] if name in BASES else BASES
    ctes = []
    if "landing_after" in (landing or "") + body:
        ctes += [f"{v} AS (\n{statement(v)}\n)" for v in LANDING_VERSIONS]
    ctes.append(f"landing_rows AS (\n{landing or 'SELECT * FROM trip_raw'}\n)")
    needed, text = [], body
    for base in reversed(bases):
        if re.search(rf"\b{base}\b", text):
            needed.append(base)
            text += statement(base)
    ctes += [f"{b} AS (\n{statement(b)}\n)" for b in reversed(needed)]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def _files(*names: str) -> str:
    return ", ".join(f"'{n}'" for n in names)


def _incremental(model: str, landing_version: str, files: tuple[str, ...], periods: tuple[str, ...]) -> str:
    """A model after a full build from trip_raw and a rebuild of ``periods``.

    Rows of other periods (NULL included) are those of the full build; the
    rebuilt periods are the model over the new landing rows of ``files`` alone.
    """
    rebuilt = f"SELECT * FROM {landing_version} WHERE _source_file IN ({_files(*files)})"
    kept = reference_sql(model)
    fresh = reference_sql(model, rebuilt)
    return (
        f"SELECT * FROM ({kept}) WHERE _source_period IS NULL OR _source_period NOT IN ({_files(*periods)})\n"
        f"UNION ALL SELECT * FROM ({fresh})"
    )


def scenario_sql(name: str) -> str | None:
    """Reference SQL for the warehouse jobs whose result SQL can state."""
    both, periods = (FEB_FILE, AUG_FILE), ("2025-02", "2026-08")
    if name == "ingest_month":
        return reference_sql("landing_rows_only", "SELECT * FROM landing_after_feb")
    if name in ("replace_by_file", "resume_after_failed_load"):
        return reference_sql("landing_rows_only", "SELECT * FROM landing_after_both")
    if name == "scan_by_name":
        return reference_sql("scanned_files")
    if name == "load_lineage":
        return reference_sql("stamped_files")
    if name == "backfill_months":
        return statement("backfill_report")
    if name == "load_seed_catalogs":
        return statement("catalog_key_report")
    if name == "build_dimensions":
        return reference_sql("dimension_sizes")
    if name == "stream_period_high_water":
        return reference_sql("period_high_water")
    if name == "stream_rejection_counts":
        return reference_sql("rejection_summary")
    if name == "stream_classify_trips":
        return reference_sql("staged_trips")
    if name == "full_refresh_rebuild":
        return reference_sql("staged_trips", "SELECT * FROM landing_after_both")
    if name in ("build_staged_trips", "replace_periods"):
        return _incremental("staged_trips", "landing_after_both", both, periods)
    if name == "build_fact_trips":
        return _incremental("fct_trips", "landing_after_both", both, periods)
    if name == "publish_late_month":
        return reference_sql("fct_trips", f"SELECT * FROM landing_after_both WHERE _source_file = '{AUG_FILE}'")
    if name == "append_new_columns":
        kept = reference_sql("staged_trips")
        fresh = reference_sql("staged_trips", f"SELECT * FROM landing_after_feb WHERE _source_file = '{FEB_FILE}'")
        return (
            f"SELECT *, CAST(NULL AS INTEGER) AS pickup_hour FROM ({kept}) "
            f"WHERE _source_period IS NULL OR _source_period <> '2025-02'\n"
            f"UNION ALL SELECT *, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour FROM ({fresh})"
        )
    if name in ("stale_periods", "incremental_slice"):
        source = reference_sql("bronze_trips", "SELECT * FROM landing_after_both")
        target = reference_sql("staged_trips")
        stale = (
            f"SELECT s._source_period, s.source_loaded_at, t.target_loaded_at FROM "
            f"(SELECT _source_period, max(_loaded_at) AS source_loaded_at FROM ({source}) GROUP BY 1) s "
            f"LEFT JOIN (SELECT _source_period, max(_loaded_at) AS target_loaded_at FROM ({target}) GROUP BY 1) t "
            f"ON s._source_period = t._source_period "
            f"WHERE t.target_loaded_at IS NULL OR s.source_loaded_at > t.target_loaded_at"
        )
        if name == "stale_periods":
            return stale
        return f"SELECT * FROM ({source}) WHERE _source_period IN (SELECT _source_period FROM ({stale}))"
    if name == "month_by_month_replay":
        monthly = (
            "SELECT * FROM trip_raw WHERE _source_file = 'yellow/yellow_tripdata_' || "
            "regexp_extract(_source_file, '[0-9]{4}-[0-9]{2}') || '.parquet' AND "
            "regexp_extract(_source_file, '[0-9]{4}-[0-9]{2}') BETWEEN '2025-01' AND '2026-07'"
        )
        return reference_sql("classified_within_period", monthly)
    if name == "rerun_without_changes":
        staged, fact = reference_sql("staged_trips"), reference_sql("fct_trips")
        return (
            f"SELECT 'staged_trips' AS model, _source_period, count(*) AS rows_before, count(*) AS rows_after, false AS rewritten "
            f"FROM ({staged}) GROUP BY 2 UNION ALL "
            f"SELECT 'fct_trips', _source_period, count(*), count(*), false FROM ({fact}) GROUP BY 2"
        )
    return None


# Job name -> the statement that states its result.
JOB_STATEMENTS = {
    "build_bronze_trips": "bronze_trips",
    "bronze_zones": "bronze_zones",
    "standardize_trips": "standardized_trips",
    "conform_trips": "conformed_trips",
    "classify_rejections": "staged_trips",
    "classify_within_period": "classified_within_period",
    "mark_duplicates": "copy_ranks",
    "valid_trips": "valid_trips",
    "rejected_trips": "rejected_trips",
    "cross_file_copies": "cross_file_copies",
    "dim_date": "dim_date",
    "dim_location": "dim_location",
    "code_dimensions": "code_dimensions",
    "fct_trips": "fct_trips",
    "star_join_trips": "star_join_trips",
    "rejection_summary": "rejection_summary",
    "load_audit": "load_audit",
    "valid_vs_rejected": "valid_vs_rejected",
    "quarantine_by_file": "quarantine_by_file",
    "dropoff_borough_flows": "dropoff_borough_flows",
    "airport_trips_by_month": "airport_trips_by_month",
    "holiday_vs_regular_days": "holiday_vs_regular_days",
    "rush_hour_speed_by_borough": "rush_hour_speed_by_borough",
    "daily_trip_series": "daily_trip_series",
    "top_pickup_zones_by_month": "top_pickup_zones_by_month",
    "zone_pair_travel_stats": "zone_pair_travel_stats",
    "vendor_month_summary": "vendor_month_summary",
    "payment_mix_by_month": "payment_mix_by_month",
    "request_source_mix": "request_source_mix",
    "unreliable_fare_share": "unreliable_fare_share",
    "profile_month_quality": "profile_month_quality",
    "duplicate_audit_by_file": "duplicate_audit_by_file",
    "unknown_code_rates": "unknown_code_rates",
    "hourly_demand_profile": "hourly_demand_profile",
    "check_not_null": "null_period_rows",
    "check_unique": "repeated_trip_ids",
    "check_relationships": "orphan_pickup_zones",
    "check_accepted_values": "unaccepted_request_sources",
    "check_expression": "non_positive_trip_spans",
    "check_row_conservation": "unconserved_periods",
    "check_reconciliation": "unreconciled_periods",
    "pickup_lag_by_file": "pickup_lag_by_file",
}
