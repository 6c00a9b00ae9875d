"""New columns, corrected files, misnamed files and catalogs that grow, on hand-built trips (made up for the test)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from test_trip_rules import JAN, LOADED, trip

from medallion.operators.differences import version_differences
from medallion.operators.overlaps import daily_peaks
from medallion.plans.audits import catalog_change_effect, layer_totals, side_by_side
from medallion.plans.gold import dim_time
from medallion.plans.inputs import read_catalogs
from medallion.plans.pipeline import transform_and_test
from medallion.plans.published import publish
from medallion.plans.reports import tips_by_payment_and_daypart, trips_by_borough_month
from medallion.plans.silver import silver_zones
from medallion.plans.trip_schema import LANDING_BUSINESS, LANDING_SCHEMA
from medallion.plans.warehouse import Warehouse

LATER = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
FEB = "yellow/yellow_tripdata_2025-02.parquet"


def at(month, day, hour=8, minute=0):
    start = dt.datetime(2025, month, day, hour, minute)
    return dict(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=10))


def make(spark, folder, rows):
    warehouse = Warehouse.create(spark)
    warehouse.create_landing(spark.createDataFrame(rows, LANDING_SCHEMA))
    catalogs = read_catalogs(spark, folder)
    warehouse.write_seeds(catalogs.tables)
    return warehouse, warehouse.catalogs()


def deliver(spark, path, rows, meter=None):
    schema, rows = T.StructType([*LANDING_BUSINESS]), [row[:-2] for row in rows]
    if meter:
        schema, rows = schema.add("Meter", "string"), [(*row, value) for row, value in zip(rows, meter, strict=True)]
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return str(path)


def files_by_period(table):
    rows = table.select("_source_period", F.input_file_name().alias("file")).distinct().collect()
    return {(row["_source_period"], row["file"]) for row in rows}


def test_an_adopted_column_reaches_the_fact_without_rewriting_history(spark, small_tables, tmp_path):
    warehouse, catalogs = make(spark, small_tables, [trip(), trip(**at(1, 20))])
    warehouse.build_staged(catalogs)
    warehouse.build_fact()
    before = files_by_period(warehouse.fact())
    schema = warehouse.fact().schema
    warehouse.adopt_source_column("meter", T.StringType())
    warehouse.adopt_source_column("METER", T.StringType())
    with pytest.raises(ValueError):
        warehouse.adopt_source_column("meter", T.LongType())
    with pytest.raises(ValueError):
        warehouse.adopt_source_column("Tip_Amount", T.StringType())
    # Two copies of a trip that differ in the new column only, and a trip without a value.
    rows = [trip(**at(2, 3)), trip(**at(2, 3)), trip(**at(2, 4)), trip(**at(2, 3))]
    path = deliver(spark, tmp_path / "feb", rows, meter=["v1 ", "v2", None, None])
    assert warehouse.ingest_month("2025-02", path, LATER) == 4
    assert warehouse.build_staged(catalogs) == warehouse.build_fact() == ["2025-02"]
    found = warehouse.fact()
    assert found.schema[: len(schema)] == schema and found.columns[-1] == "meter"
    assert {(row["_source_period"], row["pickup_datetime"].day, row["meter"]) for row in found.collect()} == {
        ("2025-01", 15, None), ("2025-01", 20, None), ("2025-02", 3, "v2"), ("2025-02", 4, None),
    }
    assert before <= files_by_period(found)
    # Later builds and published views keep the column.
    warehouse.build_staged(catalogs, full_refresh=True)
    warehouse.build_fact()
    publish(warehouse, "adopted_")
    for name, rows in (("landing.trip_raw", 2), ("silver.valid_trips", 1), ("silver.rejected_trips", 1), ("gold.fct_trips", 1)):
        assert spark.table(f"adopted_{name}").where("meter is not null").count() == rows, name
    assert spark.table("adopted_gold.fct_trips").columns[-1] != "trip_id" and warehouse.fact().where("meter = 'v2'").count() == 1


def test_a_withdrawn_second_file_rebuilds_its_month(spark, small_tables, tmp_path):
    supplement = "yellow/yellow_tripdata_2025-02_more.parquet"
    rows = [trip(), trip(**at(2, 3), _source_file=FEB), trip(**at(2, 5), _source_file=FEB)]
    warehouse, catalogs = make(spark, small_tables, rows)
    warehouse.build_staged(catalogs)
    warehouse.build_fact()
    # One new trip, and a copy that outranks one of the first file.
    warehouse.ingest_file(deliver(spark, tmp_path / "more", [trip(**at(2, 3)), trip(**at(2, 9))]), supplement, LATER)
    assert warehouse.build_staged(catalogs) == warehouse.build_fact() == ["2025-02"]
    both = warehouse.keep("audit", "both", layer_totals(warehouse))
    assert warehouse.fact().where(F.col("_loaded_at") == F.lit(LATER)).count() == 2
    warehouse.ingest_file(deliver(spark, tmp_path / "none", []), supplement, LATER)
    assert warehouse.build_staged(catalogs) == warehouse.build_fact() == ["2025-02"]
    totals = {row["_source_period"]: row for row in side_by_side(both, layer_totals(warehouse), "both", "left").collect()}
    assert [totals["2025-02"][name] for name in ("landing_rows_both", "fact_rows_both", "landing_rows_left", "fact_rows_left")] == [4, 3, 2, 2]
    assert totals["2025-02"]["fact_total_left"] == Decimal("59.50") == totals["2025-02"]["valid_total_left"]
    assert totals["2025-01"]["fact_rows_left"] == 1
    assert warehouse.build_staged(catalogs) == warehouse.build_fact() == []


def test_a_month_without_valid_trips_leaves_the_fact(spark, small_tables, tmp_path):
    warehouse, catalogs = make(spark, small_tables, [trip(), trip(**at(2, 3), _source_file=FEB)])
    warehouse.build_staged(catalogs)
    warehouse.build_fact()
    warehouse.ingest_month("2025-02", deliver(spark, tmp_path / "bad", [trip(**at(2, 3), total_amount=-1.0)]), LATER)
    assert warehouse.build_staged(catalogs) == warehouse.build_fact() == ["2025-02"]
    assert [row[0] for row in warehouse.fact().select("_source_period").collect()] == ["2025-01"]
    assert warehouse.staged().count() == 2


def test_new_catalog_codes_rebuild_everything_once(spark, small_tables):
    rows = [trip(), trip(**at(1, 16), vendorid=3), trip(**at(1, 17), pulocationid=266), trip(**at(1, 18), pulocationid=999), trip(_source_file="latest", vendorid=3)]
    warehouse, catalogs = make(spark, small_tables, rows)
    warehouse.build_staged(catalogs)
    warehouse.build_fact()
    before = warehouse.keep("audit", "before", warehouse.fact().select("trip_id", "vendor_key"))
    assert before.count() == 3
    catalogs = read_catalogs(spark, small_tables)
    warehouse.write_seeds({
        "taxi_vendors": catalogs["taxi_vendors"].union(spark.sql("SELECT 3, 'New'")),
        "zone_catalog": catalogs["zone_catalog"].union(spark.sql("SELECT 266, 'New', 'New', 'New'")),
    })
    catalogs = warehouse.catalogs()
    assert set(warehouse.build_staged(catalogs)) == set(warehouse.build_fact()) == {"2025-01", None}
    effect = {row[0]: tuple(row[1:]) for row in catalog_change_effect(before, warehouse.fact()).collect()}
    assert effect == {"2025-01": (3, 1, 1, Decimal("29.75")), None: (1, 1, 0, Decimal("0.00"))}
    assert warehouse.build_staged(warehouse.catalogs()) == warehouse.build_fact() == []


def test_misnamed_files_move_into_quarantine_whole(spark, small_tables):
    rows = [trip(), trip(_source_file="latest"), trip(_source_file="latest"), trip(_source_file="yellow/new")]
    warehouse, _ = make(spark, small_tables, rows)
    whole = warehouse.landing().collect()
    assert sorted(warehouse.quarantine_misnamed_files()) == ["latest", "yellow/new"]
    assert [row["_source_file"] for row in warehouse.landing().collect()] == [JAN]
    # A run that stopped between the two writes has left copies of a file on both sides.
    warehouse.replace_files(spark.createDataFrame(rows[1:3], LANDING_SCHEMA))
    assert warehouse.quarantine_misnamed_files() == ["latest"] and warehouse.quarantine_misnamed_files() == []
    assert sorted(map(str, warehouse.landing().union(warehouse.quarantined()).collect())) == sorted(map(str, whole))


def test_a_skipped_dimension_ends_as_a_failed_check(spark, small_tables):
    warehouse, _ = make(spark, small_tables, [trip()])
    tables = dict(read_catalogs(spark, small_tables).tables)
    tables["holiday_calendar"] = tables["holiday_calendar"].union(tables["holiday_calendar"].limit(1))
    status = {row["model"]: row["status"] for row in transform_and_test(warehouse, tables, report_only=True).collect()}
    assert status["holiday_calendar"] == "failed" and status["dim_date"] == "skipped" and status["fct_trips"] == "failed"
    assert len(status) == 18


def test_versions_are_compared_with_repeats(spark):
    schema = "k int, other string, amount decimal(10,2)"
    one, two = Decimal("1.50"), Decimal("2.00")
    before = [(1, "a", one), (1, "a", one), (2, "b", two), (3, "c", None), (None, "d", one), (5, "e", one), (5, "f", two)]
    after = [(1, "a", one), (2, "b", two), (4, "c", two), (None, "d", two), (5, "f", two), (5, "e", one)]
    found = version_differences(*(spark.createDataFrame(rows, schema) for rows in (before, after)), ["k"], "amount")
    assert {tuple(row) for row in found.collect()} == {
        (1, "corrected", 2, 1, Decimal("3.00"), one), (3, "withdrawn", 1, 0, None, None),
        (4, "added", 0, 1, None, two), (None, "corrected", 1, 1, one, two),
    }


def test_daily_peaks_equal_counting_at_every_moment(spark):
    rng, midnight = random.Random(3), dt.datetime(2025, 3, 2)

    def moment(minutes):
        return midnight + dt.timedelta(minutes=minutes)

    spans = [(a := rng.randrange(-900, 2900), a + rng.choice([1, 5, 30, 400, 1500])) for _ in range(150)]
    # Ends at midnight; starts as another ends; lasts no time; lasts half a minute.
    spans += [(-1500, -1440), (-1440, -1430), (10, 10), (4400.5, 4401), (6000, 6000.5)]
    rows = [(moment(a), moment(b)) for a, b in spans] + [(None, moment(3)), (moment(3), None), (moment(9), moment(2))]
    found = {row["day"]: (row["peak"], row["peak_at"]) for row in daily_peaks(spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz"), "a", "b").collect()}
    expected = {}
    for day in range(-3, 6):
        begin = 1440 * day
        moments = sorted({begin, *(a for a, _ in spans if begin <= a < begin + 1440)})
        counts = [(sum(a <= m < b for a, b in spans), -m) for m in moments]
        if max(counts)[0]:
            expected[moment(begin).date()] = (max(counts)[0], moment(-max(counts)[1]))
    assert found == expected


def test_trips_by_borough_and_month_sum_reliable_fares_only(spark):
    fact = spark.createDataFrame(
        [(1, 1, True, 10.0, 2.0), (1, 2, True, 30.0, 4.0), (1, 1, False, 99.0, 9.0), (2, 3, False, 5.0, 1.0), (2, 1, True, 8.0, 1.0), (2, 1, True, 9.0, None), (3, 1, True, 1.0, 1.0)],
        "pickup_date_key int, pickup_location_key int, is_fare_reliable boolean, total_amount double, trip_distance double",
    ).withColumns({name: F.col(name).cast("decimal(10,2)") for name in ("total_amount", "trip_distance")})
    dates = spark.createDataFrame([(1, "2025-01"), (2, "2025-02")], "date_key int, year_month string")
    locations = spark.createDataFrame([(1, "Queens"), (2, "Queens"), (3, "Bronx")], "location_key int, borough string")
    assert [tuple(row) for row in trips_by_borough_month(fact, dates, locations).collect()] == [
        ("2025-01", "Queens", 3, Decimal("40.00"), 20.0, 5.0), ("2025-02", "Queens", 2, Decimal("17.00"), 8.5, 1.0), ("2025-02", "Bronx", 1, None, None, 1.0),
    ]


def test_tip_shares_leave_out_unreliable_and_zero_fares(spark):
    fact = spark.createDataFrame(
        [(1, 800, True, 10.0, 2.0), (1, 801, True, 20.0, 2.0), (1, 800, True, 0.0, 5.0), (1, 800, False, 1.0, 9.0), (2, 2300, True, 0.0, 1.0)],
        "payment_type_key int, pickup_time_key int, is_fare_reliable boolean, fare_amount double, tip_amount double",
    )
    kinds = spark.createDataFrame([(1, "Card"), (2, "Cash")], "payment_type_key int, payment_type_name string")
    found = [tuple(row) for row in tips_by_payment_and_daypart(fact, kinds, dim_time(spark)).collect()]
    assert [row[:3] for row in found] == [("Card", "Ma\u00f1ana", 3), ("Cash", "Noche", 1)]
    assert found[0][3] == pytest.approx(15.0) and found[1][3] is None


def test_zone_labels_are_cleaned(spark):
    rows = [(1, " Queens ", "N/A", None), (2, "", "n/a", " N/A")]
    found = silver_zones(spark.createDataFrame(rows, "location_id long, borough string, zone string, service_zone string"))
    assert [tuple(row) for row in found.collect()] == [(1, "Queens", "Unknown", "Unknown"), (2, "Unknown", "n/a", "Unknown")]


def test_catalog_change_matches_trips_by_short_keys(spark, capsys):
    keys = [f"{i:032x}" for i in range(4)]
    before = spark.createDataFrame([(keys[0], 1), (keys[1], 99), (keys[2], 2)], "trip_id string, vendor_key int")
    rows = [(keys[0], 1, True), (keys[1], 3, True), (keys[2], 2, True), (keys[3], 2, True), (keys[3][::-1], 2, False)]
    fact = spark.createDataFrame([(*row, "2025-01", Decimal("2.50")) for row in rows], "trip_id string, vendor_key int, is_fare_reliable boolean, _source_period string, total_amount decimal(10,2)")
    effect = catalog_change_effect(before, fact)
    assert [tuple(row) for row in effect.collect()] == [("2025-01", 5, 1, 2, Decimal("2.50"))]
    effect.explain()
    assert "unhex(" in capsys.readouterr().out
