"""Cleaning rules on hand-built boundary rows (made-up trips for the test)."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from medallion.operators.dedup import with_place
from medallion.plans import gold, silver
from medallion.plans.inputs import read_catalogs
from medallion.plans.trip_schema import LANDING_SCHEMA

LOADED = dt.datetime(2026, 9, 28, 14, 0, tzinfo=dt.timezone.utc)
JAN = "yellow/yellow_tripdata_2025-01.parquet"


def trip(**changes):
    base = dict(
        vendorid=1, tpep_pickup_datetime=dt.datetime(2025, 1, 15, 8, 30), tpep_dropoff_datetime=dt.datetime(2025, 1, 15, 8, 45, 30),
        passenger_count=1.0, trip_distance=3.10, ratecodeid=1.0, store_and_fwd_flag="N", pulocationid=132, dolocationid=236,
        payment_type=1, fare_amount=20.0, extra=1.0, mta_tax=0.5, tip_amount=4.0, tolls_amount=0.0, improvement_surcharge=1.0,
        total_amount=29.75, congestion_surcharge=2.5, airport_fee=0.0, cbd_congestion_fee=0.75, request_source=None,
        _source_file=JAN, _loaded_at=LOADED,
    )
    base.update(changes)
    return tuple(base[f.name] for f in LANDING_SCHEMA.fields)


@pytest.fixture(scope="module")
def catalogs(spark, small_tables):
    return read_catalogs(spark, small_tables)


def classify(spark, catalogs, rows):
    landing = spark.createDataFrame(rows, LANDING_SCHEMA)
    return silver.classify_rejections(silver.conformed_from_landing(landing, catalogs))


def reason_of(spark, catalogs, **changes):
    rows = classify(spark, catalogs, [trip(**changes)]).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "changes, reason",
    [
        ({}, None),
        (dict(tpep_dropoff_datetime=None, total_amount=-1.0), "missing_timestamp"),
        (dict(tpep_pickup_datetime=dt.datetime(2024, 12, 31, 23, 59), tpep_dropoff_datetime=dt.datetime(2025, 1, 1, 0, 10)), "pickup_outside_file_period"),
        (dict(tpep_pickup_datetime=dt.datetime(2025, 1, 31, 23, 55), tpep_dropoff_datetime=dt.datetime(2025, 2, 1, 0, 10)), None),
        (dict(tpep_dropoff_datetime=dt.datetime(2025, 1, 15, 8, 30)), "non_positive_duration"),
        (dict(tpep_dropoff_datetime=dt.datetime(2025, 1, 16, 8, 30)), None),
        (dict(tpep_dropoff_datetime=dt.datetime(2025, 1, 16, 8, 30, 1)), "duration_over_limit"),
        (dict(trip_distance=None), "invalid_distance"),
        (dict(trip_distance=-0.01), "invalid_distance"),
        (dict(trip_distance=0.0), None),
        (dict(trip_distance=500.004), None),
        (dict(trip_distance=500.01), "distance_over_limit"),
        (dict(total_amount=None), "non_positive_total_amount"),
        (dict(total_amount=0.0), "non_positive_total_amount"),
        (dict(total_amount=0.004), "non_positive_total_amount"),
        (dict(total_amount=0.005), None),
        (dict(fare_amount=None), "missing_fare_amount"),
        (dict(pulocationid=None), "unknown_location"),
        (dict(pulocationid=999), "unknown_location"),
        (dict(pulocationid=264), None),
        (dict(_source_file="yellow/yellow_tripdata_latest.parquet"), None),
    ],
)
def test_first_matching_reason(spark, catalogs, changes, reason):
    assert reason_of(spark, catalogs, **changes)["rejection_reason"] == reason


def test_base_row_values(spark, catalogs):
    fact = gold.fct_trips(silver.valid_trips(classify(spark, catalogs, [trip()]))).collect()[0]
    assert fact["trip_duration_minutes"] == Decimal("15.50")
    assert fact["avg_speed_mph"] == Decimal("12.00")
    assert (fact["pickup_date_key"], fact["pickup_time_key"], fact["dropoff_time_key"]) == (20250115, 830, 845)


def test_conformed_codes_and_text(spark, catalogs):
    row = reason_of(spark, catalogs, vendorid=3, ratecodeid=None, payment_type=9, passenger_count=0.0,
                    store_and_fwd_flag=" y ", request_source=" ")
    assert (row["vendor_id"], row["rate_code_id"], row["payment_type_id"]) == (99, 99, 5)
    assert row["passenger_count"] is None and row["is_store_and_forward"] is True and row["request_source"] is None


def test_unreliable_fare_stays_valid(spark, catalogs):
    row = reason_of(spark, catalogs, fare_amount=-4.0, total_amount=4.30)
    assert row["rejection_reason"] is None and row["is_fare_reliable"] is False


def test_sub_second_trip_has_zero_minutes(spark, catalogs):
    row = reason_of(spark, catalogs, tpep_pickup_datetime=dt.datetime(2025, 1, 15, 8, 30, 0, 100000),
                    tpep_dropoff_datetime=dt.datetime(2025, 1, 15, 8, 30, 0, 900000))
    assert row["rejection_reason"] is None and row["trip_duration_minutes"] == Decimal("0.00")
    fact = gold.fct_trips(silver.valid_trips(classify(spark, catalogs, [trip(
        tpep_pickup_datetime=dt.datetime(2025, 1, 15, 8, 30, 0, 100000),
        tpep_dropoff_datetime=dt.datetime(2025, 1, 15, 8, 30, 0, 900000))]))).collect()[0]
    assert fact["avg_speed_mph"] is None


def test_daylight_saving_night_keeps_wall_clock(spark, catalogs):
    march = "yellow/yellow_tripdata_2025-03.parquet"
    rows = [trip(tpep_pickup_datetime=dt.datetime(2025, 3, 9, 1, 30), tpep_dropoff_datetime=dt.datetime(2025, 3, 9, 2, 30), _source_file=march)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        fact = gold.fct_trips(silver.valid_trips(classify(spark, catalogs, rows))).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert fact["trip_duration_minutes"] == Decimal("60.00") and fact["dropoff_time_key"] == 230


def test_copies_rank_and_null_versus_zero_keys(spark, catalogs):
    rows = [trip()] * 3 + [trip(total_amount=0.0)] * 2 + [trip(airport_fee=None), trip(airport_fee=0.0, tip_amount=4.0)]
    out = classify(spark, catalogs, rows).collect()
    reasons = Counter(r["rejection_reason"] for r in out)
    # Three identical trips: one valid, two duplicates; the base airport fee is 0,
    # so the 0-fee copy is a fourth copy and the NULL-fee row is its own trip.
    assert reasons == Counter({None: 2, "duplicate": 3, "non_positive_total_amount": 2})
    keys = {r["trip_id"] for r in out}
    assert len(keys) == 3


def test_copy_in_later_file_hides_both_unless_within_period(spark, catalogs):
    later = dt.datetime(2026, 9, 28, 15, 0, tzinfo=dt.timezone.utc)
    rows = [trip(), trip(_source_file="yellow/yellow_tripdata_2025-02.parquet", _loaded_at=later)]
    landing = spark.createDataFrame(rows, LANDING_SCHEMA)
    conformed = silver.conformed_from_landing(landing, catalogs)
    across = sorted((r["_source_period"], r["rejection_reason"]) for r in silver.classify_rejections(conformed).collect())
    assert across == [("2025-01", "duplicate"), ("2025-02", "pickup_outside_file_period")]
    within = sorted((r["_source_period"], r["rejection_reason"]) for r in silver.classify_rejections(conformed, within_period=True).collect())
    assert within == [("2025-01", None), ("2025-02", "pickup_outside_file_period")]


def test_stored_trips_are_classified_where_they_are(spark, catalogs, tmp_path):
    # Made-up trips: some are copies from other loads or files, some begin alike but differ in the tip.
    rows = [
        trip(tip_amount=float(i % 7), _loaded_at=LOADED + dt.timedelta(days=i % 3), _source_file=(JAN, JAN.replace("-01", "-02"))[i % 2],
             passenger_count=None if i % 5 else 1.0)
        for i in range(120)
    ]
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing")
    stored = with_place(spark.read.parquet(f"{tmp_path}/landing"), silver.PLACE)
    conformed = silver.conformed_from_landing(stored, catalogs)
    for within_period in (False, True):
        staged = silver.classify_rejections(conformed, within_period).collect()
        moved = silver.classify_rejections(conformed.drop(silver.PLACE), within_period).collect()
        assert Counter(staged) == Counter(moved)
        assert [row["trip_id"] for row in staged] == [row["trip_id"] for row in conformed.collect()]
    valid = silver.valid_from_conformed(conformed).collect()
    assert Counter(valid) == Counter(silver.valid_from_conformed(conformed.drop(silver.PLACE)).collect()) and valid


def test_cross_file_copies_move_few_columns(spark, catalogs, capsys):
    later = JAN.replace("-01", "-02")
    rows = [trip(), trip(), trip(_source_file=later), trip(tip_amount=5.0), trip(tip_amount=5.0)]
    found = silver.cross_file_copies(silver.conformed_from_landing(spark.createDataFrame(rows, LANDING_SCHEMA), catalogs))
    assert [tuple(row)[1:] for row in found.collect()] == [(2, 3, JAN, "2025-01", True)]
    found.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate(keys=" in line]
    assert moved and not any("tolls_amount" in line for line in moved)
