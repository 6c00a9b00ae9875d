"""Gold: the star schema -- six dimensions and the trip fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions.temporal import date_key, time_key
from medallion.plans.trip_schema import AMOUNTS, CALENDAR_END, CALENDAR_START, FACT_COLUMNS

# Day parts by pickup hour: 0-5, 6-11, 12-17 and 18-23.
DAY_PARTS = [(0, 5, "Madrugada"), (6, 11, "Mañana"), (12, 17, "Tarde"), (18, 23, "Noche")]
# Rush hours, inclusive, on every day of the week.
RUSH_HOURS = [(7, 9), (16, 19)]


def dim_date(holidays: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with holiday flags.

    The days are generated from the holiday table's session so the calendar
    needs no input beyond its bounds; holidays join on the date.
    """
    spark = holidays.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date")
    )
    d = F.col("full_date")
    hol = holidays.select(F.col("holiday_date"), F.col("holiday_name"))
    cal = days.join(F.broadcast(hol), d == F.col("holiday_date"), "left")
    return cal.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.col("holiday_date").isNotNull().alias("is_holiday"),
        F.col("holiday_name"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day: HHMM key, label, day part, rush flag."""
    m = F.col("id")
    hour, minute = (F.floor(m / 60)).cast("int"), (m % 60).cast("int")
    part = None
    for lo, hi, name in DAY_PARTS:
        cond = hour.between(lo, hi)
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    rush = F.lit(False)
    for lo, hi in RUSH_HOURS:
        rush = rush | hour.between(lo, hi)
    return spark.range(1440).select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")).alias(
            "time_label"
        ),
        part.alias("day_part"),
        rush.alias("is_rush_hour"),
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """Zones with cleaned labels; airports are zones whose name says so."""
    return zones.select(
        F.col("location_id").alias("location_key"),
        "borough",
        "zone",
        "service_zone",
        F.col("zone").ilike("%airport%").alias("is_airport"),
    )


def code_dimension(catalog: DataFrame, name: str) -> DataFrame:
    """``<name>_key`` and ``<name>_name`` from a code catalog."""
    key, label = catalog.columns[0], catalog.columns[1]
    return catalog.select(F.col(key).cast("int").alias(f"{name}_key"), F.col(label).alias(f"{name}_name"))


def fct_trips(valid: DataFrame, adopted: Sequence[str] = ()) -> DataFrame:
    """Valid trips projected to the fact with computed keys and average speed.

    ``adopted`` names source columns that the fact carries unchanged.

    Date and time keys are arithmetic on the wall-clock timestamps, so no
    dimension lookup is needed.  Speed is distance * 60 / minutes, rounded half
    away from zero, and NULL unless the duration is positive.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    minutes = F.col("trip_duration_minutes")
    speed = F.when(minutes > 0, F.round(F.col("trip_distance") * 60 / minutes, 2)).cast("decimal(18,2)")
    return valid.select(
        "trip_id",
        date_key(pickup).alias("pickup_date_key"),
        time_key(pickup).alias("pickup_time_key"),
        date_key(dropoff).alias("dropoff_date_key"),
        time_key(dropoff).alias("dropoff_time_key"),
        F.col("pickup_location_id").alias("pickup_location_key"),
        F.col("dropoff_location_id").alias("dropoff_location_key"),
        F.col("vendor_id").alias("vendor_key"),
        F.col("rate_code_id").alias("rate_code_key"),
        F.col("payment_type_id").alias("payment_type_key"),
        "pickup_datetime",
        "dropoff_datetime",
        "is_store_and_forward",
        "request_source",
        "is_fare_reliable",
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        speed.alias("avg_speed_mph"),
        *AMOUNTS,
        "_source_period",
        "_loaded_at",
        *adopted,
    ).select(*FACT_COLUMNS, *adopted)


def prefixed(dim: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Dimension columns renamed for one role, e.g. pickup_year_month."""
    return dim.select(*[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def star_join_trips(
    fact: DataFrame,
    dates: DataFrame,
    times: DataFrame,
    locations: DataFrame,
    vendors: DataFrame,
    rate_codes: DataFrame,
    payment_types: DataFrame,
) -> DataFrame:
    """Each fact row widened with role-playing dimension attributes.

    Inner joins: a fact row whose key has no dimension row drops out.  Date
    and time dimensions are bounded by construction and always broadcast;
    location and code dimensions come from catalogs and arrive already hinted
    when their measured size allows, so the joins run inside one stage.
    """
    pd_ = F.broadcast(prefixed(dates, "pickup", ["date_key", "year_month", "day_name", "is_weekend", "is_holiday"]))
    dd = F.broadcast(prefixed(dates, "dropoff", ["date_key", "full_date"]))
    pt = F.broadcast(prefixed(times, "pickup", ["time_key", "day_part", "is_rush_hour"]))
    dt_ = F.broadcast(prefixed(times, "dropoff", ["time_key", "time_label"]))
    pl = prefixed(locations, "pickup", ["location_key", "borough", "zone", "is_airport"])
    dl = prefixed(locations, "dropoff", ["location_key", "borough", "zone", "is_airport"])
    out = (
        fact.join(pd_, "pickup_date_key")
        .join(dd, "dropoff_date_key")
        .join(pt, "pickup_time_key")
        .join(dt_, "dropoff_time_key")
        .join(pl, "pickup_location_key")
        .join(dl, "dropoff_location_key")
        .join(vendors, "vendor_key")
        .join(rate_codes, "rate_code_key")
        .join(payment_types, "payment_type_key")
    )
    return out.select(
        "trip_id",
        "pickup_year_month",
        "pickup_day_name",
        "pickup_is_weekend",
        "pickup_is_holiday",
        "pickup_day_part",
        "pickup_is_rush_hour",
        "dropoff_full_date",
        "dropoff_time_label",
        "pickup_borough",
        "pickup_zone",
        "pickup_is_airport",
        "dropoff_borough",
        "dropoff_zone",
        "dropoff_is_airport",
        "vendor_name",
        "rate_code_name",
        "payment_type_name",
        "total_amount",
        "is_fare_reliable",
    )
