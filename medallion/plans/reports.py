"""Analyses over the star schema, the silver layer and the landing table.

Every report aggregates with ``groupBy`` (partial aggregation before the
exchange, so a hot zone or file crosses it as one row per task) after
broadcast joins to bounded dimensions.  Windows only run over already
aggregated rows (per month and zone, per file and reason), never over trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REVENUE = "decimal(20,2)"


def _mean(c: Column | str) -> Column:
    """Mean as a double: the exact decimal sum divided by the non-NULL count.

    ``avg`` over a decimal would round the mean to six places first.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double") / F.count(c)


def _reliable_sum(value: str = "total_amount") -> Column:
    """Sum over reliable fares; NULL when the group has none."""
    return F.sum(F.when(F.col("is_fare_reliable"), F.col(value))).cast(REVENUE)


def _with_pickup_date(fact: DataFrame, dates: DataFrame, columns: list[str]) -> DataFrame:
    d = F.broadcast(dates.select(F.col("date_key").alias("pickup_date_key"), *columns))
    return fact.join(d, "pickup_date_key")


def _with_location(fact: DataFrame, locations: DataFrame, role: str, columns: list[str]) -> DataFrame:
    loc = locations.select(
        F.col("location_key").alias(f"{role}_location_key"), *[F.col(c).alias(f"{role}_{c}") for c in columns]
    )
    return fact.join(loc, f"{role}_location_key")


def _with_pickup_time(fact: DataFrame, times: DataFrame, columns: list[str]) -> DataFrame:
    t = F.broadcast(times.select(F.col("time_key").alias("pickup_time_key"), *columns))
    return fact.join(t, "pickup_time_key")


def trips_by_borough_month(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips, reliable revenue, average ticket and distance per month and borough."""
    rows = _with_location(_with_pickup_date(fact, dates, ["year_month"]), locations, "pickup", ["borough"])
    out = rows.groupBy("year_month", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        _reliable_sum().alias("revenue"),
        _mean(F.when(F.col("is_fare_reliable"), F.col("total_amount"))).alias("avg_ticket"),
        _mean("trip_distance").alias("avg_distance_mi"),
    )
    return out.orderBy(F.col("year_month"), F.col("trips").desc(), F.col("pickup_borough"))


def tips_by_payment_and_daypart(fact: DataFrame, payment_types: DataFrame, times: DataFrame) -> DataFrame:
    """Reliable trips and mean tip percentage of fare per payment type and day part.

    The mean is over rows with a non-zero fare; zero fares count as trips.
    """
    rows = _with_pickup_time(fact.where(F.col("is_fare_reliable")), times, ["day_part"])
    rows = rows.join(payment_types, "payment_type_key")
    ratio = F.when(F.col("fare_amount") != 0, F.col("tip_amount").cast("double") / F.col("fare_amount").cast("double"))
    out = rows.groupBy("payment_type_name", "day_part").agg(
        F.count(F.lit(1)).alias("trips"), (F.avg(ratio) * 100).alias("avg_tip_pct")
    )
    return out.orderBy("payment_type_name", "day_part")


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per file period and reason, repeats counted."""
    out = rejected.groupBy("_source_period", "rejection_reason").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return out.orderBy(F.col("_source_period"), F.col("rows_rejected").desc(), F.col("rejection_reason"))


def load_audit(landing: DataFrame, source_file: str | None = None) -> DataFrame:
    """Row count and latest load instant per source file (optionally one file)."""
    if source_file is not None:
        landing = landing.where(F.col("_source_file") == source_file)
    out = landing.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_loaded_at").alias("loaded_at")
    )
    return out.orderBy("_source_file")


def valid_vs_rejected(staged: DataFrame) -> DataFrame:
    """Valid, rejected and total staged rows per file period, in one pass."""
    reason = F.col("rejection_reason")
    return staged.groupBy("_source_period").agg(
        F.count_if(reason.isNull()).alias("valid_rows"),
        F.count_if(reason.isNotNull()).alias("rejected_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).orderBy("_source_period")


def quarantine_by_file(staged: DataFrame) -> DataFrame:
    """Rejected rows per source file and reason, with their share of the file."""
    per_reason = staged.groupBy("_source_file", "rejection_reason").agg(F.count(F.lit(1)).alias("rows_rejected"))
    file_rows = F.sum("rows_rejected").over(Window.partitionBy("_source_file"))
    return (
        per_reason.withColumn("share", F.col("rows_rejected") / file_rows)
        .where(F.col("rejection_reason").isNotNull())
        .select("_source_file", "rejection_reason", "rows_rejected", F.col("share").cast("double"))
    )


def dropoff_borough_flows(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and mean duration and distance per pickup and dropoff borough."""
    rows = _with_location(_with_location(fact, locations, "pickup", ["borough"]), locations, "dropoff", ["borough"])
    return rows.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        _mean("trip_duration_minutes").alias("avg_duration_minutes"),
        _mean("trip_distance").alias("avg_distance_mi"),
    )


def airport_trips_by_month(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Per pickup month: trips, airport pickups and dropoffs, airport fees."""
    rows = _with_pickup_date(fact, dates, ["year_month"])
    rows = _with_location(_with_location(rows, locations, "pickup", ["is_airport"]), locations, "dropoff", ["is_airport"])
    return rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("pickup_is_airport")).alias("airport_pickups"),
        F.count_if(F.col("dropoff_is_airport")).alias("airport_dropoffs"),
        F.sum("airport_fee_amount").cast(REVENUE).alias("airport_fee_total"),
    )


def holiday_vs_regular_days(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily trip volume on holidays, weekends and regular weekdays.

    Trips are first counted per pickup day (one row per day crosses the
    exchange), then the days are rolled up by kind.
    """
    daily = fact.groupBy("pickup_date_key").agg(
        F.count(F.lit(1)).alias("trips"), _reliable_sum().alias("reliable_revenue")
    )
    rows = _with_pickup_date(daily, dates, ["is_holiday", "is_weekend"])
    return rows.groupBy("is_holiday", "is_weekend").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.count(F.lit(1)).alias("active_days"),
        (F.sum("trips") / F.count(F.lit(1))).cast("double").alias("trips_per_day"),
        F.sum("reliable_revenue").cast(REVENUE).alias("reliable_revenue"),
    )


def rush_hour_speed_by_borough(fact: DataFrame, times: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and mean speed in and out of rush hour per pickup borough."""
    rows = _with_location(_with_pickup_time(fact, times, ["is_rush_hour"]), locations, "pickup", ["borough"])
    return rows.groupBy("pickup_borough", "is_rush_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("avg_speed_mph").alias("speed_trips"),
        _mean("avg_speed_mph").alias("avg_speed_mph"),
    )


def daily_trip_series(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """A gap-free daily series over the loaded months, days without trips included.

    The loaded months run from the first to the last file period in the fact.
    The bounds are found with a window over the calendar (a bounded table),
    so no value goes through the driver and no range join is needed.
    """
    months = fact.where(F.col("_source_period").isNotNull()).groupBy(F.col("_source_period").alias("ym")).agg(
        F.lit(True).alias("loaded")
    )
    cal = dates.join(F.broadcast(months), dates["year_month"] == months["ym"], "left")
    everything = Window.partitionBy()
    lo = F.min(F.when(F.col("loaded"), F.col("year_month"))).over(everything)
    hi = F.max(F.when(F.col("loaded"), F.col("year_month"))).over(everything)
    days = cal.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("year_month").between(F.col("_lo"), F.col("_hi")))
    daily = fact.groupBy(F.col("pickup_date_key").alias("date_key")).agg(
        F.count(F.lit(1)).alias("trips"), _reliable_sum().alias("reliable_revenue")
    )
    out = days.join(daily, "date_key", "left")
    return out.select(
        "date_key",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("reliable_revenue"), F.lit(0)).cast(REVENUE).alias("reliable_revenue"),
        "is_weekend",
        "is_holiday",
    ).orderBy("date_key")


def top_pickup_zones_by_month(fact: DataFrame, dates: DataFrame, locations: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest pickup zones per pickup month; ties broken by zone id."""
    counts = (
        _with_pickup_date(fact, dates, ["year_month"])
        .groupBy("year_month", F.col("pickup_location_key").alias("location_key"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("year_month").orderBy(F.col("trips").desc(), F.col("location_key").asc())
    ranked = counts.withColumn("zone_rank", F.row_number().over(w)).where(F.col("zone_rank") <= top)
    return ranked.join(locations.select("location_key", "zone"), "location_key").select(
        "year_month", F.col("zone_rank").cast("int"), "location_key", "zone", "trips"
    )


def zone_pair_travel_stats(fact: DataFrame) -> DataFrame:
    """Volume, duration, distance, speed and revenue per zone pair."""
    return fact.groupBy("pickup_location_key", "dropoff_location_key").agg(
        F.count(F.lit(1)).alias("trips"),
        _mean("trip_duration_minutes").alias("avg_duration_minutes"),
        _mean("trip_distance").alias("avg_distance_mi"),
        _mean("avg_speed_mph").alias("avg_speed_mph"),
        _reliable_sum().alias("reliable_revenue"),
    )


def vendor_month_summary(fact: DataFrame, dates: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per pickup month and vendor: trips, unreliable fares, revenue, passengers."""
    rows = _with_pickup_date(fact, dates, ["year_month"]).join(vendors, "vendor_key")
    return rows.groupBy("year_month", "vendor_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(~F.col("is_fare_reliable")).alias("unreliable_trips"),
        _reliable_sum().alias("reliable_revenue"),
        F.avg("passenger_count").cast("double").alias("avg_passengers"),
    )


def payment_mix_by_month(fact: DataFrame, dates: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Share of each payment type among the month's trips."""
    rows = _with_pickup_date(fact, dates, ["year_month"]).join(payment_types, "payment_type_key")
    counts = rows.groupBy("year_month", "payment_type_name").agg(F.count(F.lit(1)).alias("trips"))
    month = F.sum("trips").over(Window.partitionBy("year_month"))
    return counts.withColumn("share", (F.col("trips") / month).cast("double"))


def request_source_mix(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips per pickup month and standardized request source."""
    rows = _with_pickup_date(fact, dates, ["year_month"])
    return rows.groupBy("year_month", "request_source").agg(F.count(F.lit(1)).alias("trips"))


def unreliable_fare_share(valid: DataFrame) -> DataFrame:
    """Share of valid trips with an unreliable fare, per file period and vendor."""
    out = valid.groupBy("_source_period", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(~F.col("is_fare_reliable")).alias("unreliable_trips")
    )
    return out.withColumn("unreliable_share", (F.col("unreliable_trips") / F.col("trips")).cast("double"))


def profile_month_quality(bronze: DataFrame) -> DataFrame:
    """Raw quality problems per landed month, before any cleaning.

    Identical rows are collapsed first (map-side), so exact repeats are the
    difference between rows and collapsed groups, and every other measure is
    a count-weighted sum over the groups -- two aggregations, no join.
    """
    groups = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("long")

    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return groups.groupBy("_source_period").agg(
        F.sum("_n").cast("long").alias("rows"),
        weighted(F.col("ratecodeid").isNull()).alias("null_rate_code"),
        weighted(F.col("passenger_count") == 0).alias("zero_passengers"),
        weighted(pickup.isNotNull() & dropoff.isNotNull() & (dropoff <= pickup)).alias("non_positive_duration"),
        weighted(F.col("trip_distance") == 0).alias("zero_distance"),
        weighted(F.col("total_amount") <= 0).alias("non_positive_total"),
        weighted((F.col("fare_amount") < 0) & (F.col("total_amount") > 0)).alias("negative_fare_positive_total"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
    )


def duplicate_audit_by_file(staged: DataFrame) -> DataFrame:
    """Rows, distinct trips and rows marked duplicate per source file."""
    per_trip = staged.groupBy("_source_file", "trip_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("rejection_reason") == "duplicate").alias("_dups")
    )
    return per_trip.groupBy("_source_file").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_trips"),
        F.sum("_dups").cast("long").alias("duplicate_rows"),
    )


def unknown_code_rates(conformed: DataFrame, vendor: int = 99, rate_code: int = 99, payment: int = 5) -> DataFrame:
    """Rows per file period whose codes ended up as the Unknown members."""
    return conformed.groupBy("_source_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("vendor_id") == vendor).alias("unknown_vendor"),
        F.count_if(F.col("rate_code_id") == rate_code).alias("unknown_rate_code"),
        F.count_if(F.col("payment_type_id") == payment).alias("unknown_payment"),
    )


def hourly_demand_profile(fact: DataFrame, dates: DataFrame, times: DataFrame) -> DataFrame:
    """Trips and reliable revenue by ISO weekday and hour of pickup."""
    rows = _with_pickup_time(_with_pickup_date(fact, dates, ["day_of_week"]), times, ["hour"])
    return rows.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("trips"), _reliable_sum().alias("reliable_revenue")
    )


def approx_distinct_trips_by_period(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct trips per period.

    A relative standard deviation of 1% keeps the estimate well within 5% of
    the exact count while each partial sketch stays a few KB.
    """
    return conformed.groupBy("_source_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trip_id", rsd).cast("double").alias("distinct_trips_est"),
    )


def approx_duration_quantiles_by_borough(fact: DataFrame, locations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile trip duration per pickup borough.

    ``percentile_approx`` keeps a mergeable summary per partition; with
    ``accuracy`` 10000 the rank error is at most 0.01% of the group's trips,
    and every returned value is one of the group's durations.
    """
    rows = _with_location(fact, locations, "pickup", ["borough"])
    q = F.percentile_approx(F.col("trip_duration_minutes").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(
        "pickup_borough",
        "trips",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def pickup_lag_by_file(bronze: DataFrame) -> DataFrame:
    """Per source file: rows picked up before, in or after the file's month.

    Late rows (an earlier month) and early rows (a later month) are what the
    out-of-period rule rejects; ``max_months_late`` shows how stale the
    oldest row of a delivery is.  Rows without a pickup or a file period are
    counted in ``rows`` only.
    """
    pickup_month = F.trunc(F.to_date("tpep_pickup_datetime"), "month")
    file_month = F.try_to_date(F.concat(F.col("_source_period"), F.lit("-01")))
    lag = F.months_between(file_month, pickup_month).cast("int")
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 0).alias("earlier_month_rows"),
        F.count_if(lag == 0).alias("in_month_rows"),
        F.count_if(lag < 0).alias("later_month_rows"),
        F.max(F.when(lag > 0, lag)).alias("max_months_late"),
    )
