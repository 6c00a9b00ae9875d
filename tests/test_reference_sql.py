"""Every model, report and check job equals its reference SQL statement."""

import pytest

import compare
from medallion.plans import model_jobs
from medallion.plans.reference_sql import JOB_STATEMENTS, reference_sql

NAMES = sorted(JOB_STATEMENTS)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_tables, name):
    _check(spark, small_tables, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_tables, name):
    # The odd tables hold NULLs, repeated rows and repeated keys.
    _check(spark, odd_tables, name)


def _check(spark, folder, name):
    con = compare.duck(folder)
    got = compare.rows_of_spark(getattr(model_jobs, name)(spark, folder))
    want = compare.rows_of_duck(con, reference_sql(JOB_STATEMENTS[name]))
    assert got == want, compare.diff(got, want)
