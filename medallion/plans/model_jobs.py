"""Jobs over a folder of input tables: models, reports and checks of a full build.

Each function takes a session and the folder holding the Parquet tables
(``trip_raw``, the five catalogs and the incoming monthly files) and returns
a lazy DataFrame.  Nothing is written; every job recomputes from the landing
table, so each is a single Spark plan that Catalyst optimizes end to end.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.operators import quality
from medallion.operators.dedup import with_place
from medallion.operators.joins import bounded_broadcast
from medallion.plans import bronze, gold, reports, silver
from medallion.plans.inputs import TripInputs


class FullBuild:
    """Lazy models of a full build over the landing table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.inputs = TripInputs.read(spark, folder)
        self.spark = spark
        self.catalogs = self.inputs.catalogs

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze.bronze_trips(self.inputs.landing)

    @cached_property
    def standardized(self) -> DataFrame:
        return silver.standardize_trips(self.bronze)

    @cached_property
    def conformed(self) -> DataFrame:
        return silver.conform_trips(self.standardized, self.catalogs)

    @cached_property
    def placed(self) -> DataFrame:
        """Conformed trips that know where they are stored."""
        return silver.conformed_from_landing(with_place(self.inputs.landing, silver.PLACE), self.catalogs)

    @cached_property
    def staged(self) -> DataFrame:
        return silver.classify_rejections(self.placed)

    @cached_property
    def valid(self) -> DataFrame:
        return silver.valid_from_conformed(self.placed)

    @cached_property
    def rejected(self) -> DataFrame:
        return silver.rejected_trips(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fct_trips(self.valid)

    @cached_property
    def zones(self) -> DataFrame:
        return silver.silver_zones(self.catalogs["zone_catalog"])

    @cached_property
    def dates(self) -> DataFrame:
        return gold.dim_date(self.catalogs["holiday_calendar"])

    @cached_property
    def times(self) -> DataFrame:
        return gold.dim_time(self.spark)

    @cached_property
    def locations(self) -> DataFrame:
        return bounded_broadcast(gold.dim_location(self.zones), self.catalogs.rows["zone_catalog"])

    def code_dim(self, catalog: str, name: str) -> DataFrame:
        return bounded_broadcast(gold.code_dimension(self.catalogs[catalog], name), self.catalogs.rows[catalog])

    @property
    def vendors(self) -> DataFrame:
        return self.code_dim("taxi_vendors", "vendor")

    @property
    def rate_codes(self) -> DataFrame:
        return self.code_dim("rate_codes", "rate_code")

    @property
    def payment_types(self) -> DataFrame:
        return self.code_dim("payment_types", "payment_type")


# Models -------------------------------------------------------------------


def build_bronze_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trip rows with the period of their file."""
    return FullBuild(spark, folder).bronze


def bronze_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone catalog as stored, with its source-file label."""
    return bronze.bronze_zones(TripInputs.read(spark, folder).table("zone_catalog"))


def standardize_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trips renamed and typed, before conforming."""
    return FullBuild(spark, folder).standardized


def conform_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed trip typed, keyed and conformed against the catalogs."""
    return FullBuild(spark, folder).conformed


def classify_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every conformed trip with its first rejection reason (the staged table)."""
    return FullBuild(spark, folder).staged


def classify_within_period(spark: SparkSession, folder: str) -> DataFrame:
    """Classification with duplicates ranked only within one file period."""
    return silver.classify_rejections(FullBuild(spark, folder).placed, within_period=True)


def mark_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each conformed row's rank among the copies of its trip."""
    return silver.mark_duplicates(FullBuild(spark, folder).conformed)


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The clean trip layer: one row per valid trip."""
    return FullBuild(spark, folder).valid


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: every rejected row with its reason."""
    return FullBuild(spark, folder).rejected


def clean_zone_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The zone catalog with standardized labels."""
    return FullBuild(spark, folder).zones


def cross_file_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Trips delivered in more than one file."""
    return silver.cross_file_copies(FullBuild(spark, folder).conformed)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension with holiday flags."""
    return FullBuild(spark, folder).dates


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The minute-of-day dimension."""
    return FullBuild(spark, folder).times


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension with airport flags."""
    return FullBuild(spark, folder).locations


def code_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor, rate-code and payment-type dimensions stacked."""
    b = FullBuild(spark, folder)
    parts = [
        b.vendors.select(F.lit("dim_vendor").alias("dimension"), F.col("vendor_key").alias("code_key"), F.col("vendor_name").alias("code_name")),
        b.rate_codes.select(F.lit("dim_rate_code").alias("dimension"), F.col("rate_code_key").alias("code_key"), F.col("rate_code_name").alias("code_name")),
        b.payment_types.select(F.lit("dim_payment_type").alias("dimension"), F.col("payment_type_key").alias("code_key"), F.col("payment_type_name").alias("code_name")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact of a full build."""
    return FullBuild(spark, folder).fact


def star_join_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows widened with role-playing dimension attributes."""
    b = FullBuild(spark, folder)
    return gold.star_join_trips(b.fact, b.dates, b.times, b.locations, b.vendors, b.rate_codes, b.payment_types)


# Reports ------------------------------------------------------------------


def trips_by_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.trips_by_borough_month(b.fact, b.dates, b.locations)


def tips_by_payment_and_daypart(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.tips_by_payment_and_daypart(b.fact, b.payment_types, b.times)


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rejection_summary(FullBuild(spark, folder).rejected)


def load_audit(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    return reports.load_audit(TripInputs.read(spark, folder).landing, source_file)


def valid_vs_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.valid_vs_rejected(FullBuild(spark, folder).staged)


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarantine_by_file(FullBuild(spark, folder).staged)


def dropoff_borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.dropoff_borough_flows(b.fact, b.locations)


def airport_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.airport_trips_by_month(b.fact, b.dates, b.locations)


def holiday_vs_regular_days(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.holiday_vs_regular_days(b.fact, b.dates)


def rush_hour_speed_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.rush_hour_speed_by_borough(b.fact, b.times, b.locations)


def daily_trip_series(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.daily_trip_series(b.fact, b.dates)


def top_pickup_zones_by_month(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.top_pickup_zones_by_month(b.fact, b.dates, b.locations)


def zone_pair_travel_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_pair_travel_stats(FullBuild(spark, folder).fact)


def vendor_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.vendor_month_summary(b.fact, b.dates, b.vendors)


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.payment_mix_by_month(b.fact, b.dates, b.payment_types)


def request_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.request_source_mix(b.fact, b.dates)


def unreliable_fare_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unreliable_fare_share(FullBuild(spark, folder).valid)


def profile_month_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_month_quality(FullBuild(spark, folder).bronze)


def duplicate_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_audit_by_file(FullBuild(spark, folder).staged)


def unknown_code_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_code_rates(FullBuild(spark, folder).conformed)


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.hourly_demand_profile(b.fact, b.dates, b.times)


def approx_distinct_trips_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_trips_by_period(FullBuild(spark, folder).conformed)


def approx_duration_quantiles_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    b = FullBuild(spark, folder)
    return reports.approx_duration_quantiles_by_borough(b.fact, b.locations)


# Single checks ------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows whose file period could not be derived."""
    return quality.check_not_null(FullBuild(spark, folder).bronze, "_source_period")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys held by more than one conformed row."""
    return quality.check_unique(FullBuild(spark, folder).conformed, "trip_id")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones of conformed trips missing from the zone catalog."""
    b = FullBuild(spark, folder)
    return quality.check_relationships(b.conformed, "pickup_location_id", b.zones, "location_id")


ACCEPTED_REQUEST_SOURCES = ("APP", "STREET HAIL", "DISPATCH")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Request sources outside the accepted list."""
    return quality.check_accepted_values(FullBuild(spark, folder).conformed, "request_source", ACCEPTED_REQUEST_SOURCES)


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed trips whose dropoff is not after the pickup."""
    return quality.check_expression(FullBuild(spark, folder).conformed, "dropoff_datetime > pickup_datetime")


def check_row_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Periods whose staged row count differs from bronze."""
    b = FullBuild(spark, folder)
    return quality.check_row_conservation(b.bronze, b.staged)


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Periods where valid trips and the fact disagree on rows or revenue."""
    b = FullBuild(spark, folder)
    return quality.check_reconciliation(b.valid, b.fact, "total_amount")


def pickup_lag_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delivered file picked up before, in or after its month."""
    return reports.pickup_lag_by_file(FullBuild(spark, folder).bronze)
