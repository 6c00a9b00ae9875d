"""Warehouse jobs on storage equal the SQL statement of their end state."""

import pytest

import compare
from medallion.plans import scenario_jobs
from medallion.plans.reference_sql import scenario_sql

JOBS = {
    "ingest_month": scenario_jobs.ingest_month,
    "backfill_months": scenario_jobs.backfill_months,
    "scan_by_name": scenario_jobs.scan_by_name_job,
    "load_lineage": scenario_jobs.load_lineage_job,
    "replace_by_file": scenario_jobs.replace_by_file,
    "load_seed_catalogs": scenario_jobs.load_seed_catalogs,
    "build_dimensions": scenario_jobs.build_dimensions,
    "stale_periods": scenario_jobs.stale_periods,
    "incremental_slice": scenario_jobs.incremental_slice_job,
    "replace_periods": scenario_jobs.replace_periods,
    "build_staged_trips": scenario_jobs.build_staged_trips,
    "build_fact_trips": scenario_jobs.build_fact_trips,
    "full_refresh_rebuild": scenario_jobs.full_refresh_rebuild,
    "publish_late_month": scenario_jobs.publish_late_month,
    "append_new_columns": scenario_jobs.append_new_columns,
    "rerun_without_changes": scenario_jobs.rerun_without_changes,
    "month_by_month_replay": scenario_jobs.month_by_month_replay,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_scenario_end_state(spark, small_tables, name):
    con = compare.duck(small_tables)
    got = compare.rows_of_spark(JOBS[name](spark, small_tables))
    want = compare.rows_of_duck(con, scenario_sql(name))
    assert got == want, compare.diff(got, want)


def test_reload_changes_only_the_reloaded_month(spark, small_tables):
    rows = scenario_jobs.reload_corrected_month(spark, small_tables).collect()
    changed = {(r["layer"], r["_source_period"]) for r in rows if r["changed"]}
    assert changed == {("landing", "2025-02"), ("staged_trips", "2025-02"), ("fct_trips", "2025-02")}


def test_gated_build_skips_downstream_of_a_failed_check(spark, small_tables):
    status = {r["model"]: (r["status"], r["row_count"]) for r in scenario_jobs.transform_and_test(spark, small_tables).collect()}
    # The file whose name holds no period fails the bronze period check.
    assert status["bronze_trips"][0] == "failed"
    for model in ("staged_trips", "valid_trips", "rejected_trips", "fct_trips"):
        assert status[model] == ("skipped", None)
    for model in ("dim_date", "dim_time", "dim_location", "silver_zones", "zone_catalog"):
        assert status[model][0] == "built"
    assert status["dim_date"][1] == 1095 and status["dim_time"][1] == 1440


def test_check_suite_counts_91_checks(spark, small_tables):
    rows = scenario_jobs.quality_check_suite(spark, small_tables).collect()
    assert len(rows) == 91
    failed = {(r["model"], r["kind"], r["target"]) for r in rows if not r["passed"]}
    assert ("bronze_trips", "not_null", "_source_period") in failed
    assert ("staged_trips", "custom", "row_conservation") in failed
    assert all(r["passed"] for r in rows if r["model"].startswith("dim_"))


def test_check_suite_failures_match_sql_counts(spark, small_tables):
    from medallion.plans.reference_sql import reference_sql

    con = compare.duck(small_tables)

    def count(statement):
        return con.execute(f"SELECT count(*) FROM ({reference_sql(statement)})").fetchall()[0][0]

    failures = {(r["model"], r["kind"], r["target"]): r["failures"] for r in scenario_jobs.quality_check_suite(spark, small_tables).collect()}
    assert failures[("bronze_trips", "not_null", "_source_period")] == count("null_period_rows")
    assert failures[("staged_trips", "not_null", "_source_period")] == count("null_period_rows")
    assert failures[("staged_trips", "custom", "row_conservation")] == count("unconserved_periods")
    assert failures[("fct_trips", "custom", "reconciliation")] == count("unreconciled_periods")
    assert failures[("valid_trips", "unique", "trip_id")] == 0
    assert failures[("trip_raw", "not_null", "_loaded_at")] == 0
