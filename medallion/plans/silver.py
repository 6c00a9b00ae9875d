"""Silver: typed, conformed and classified trips, split into valid and rejected.

No row is dropped while cleaning.  Every landed row is typed and conformed,
given the first rejection reason it matches (or NULL), and stored in the
staged table; the valid and rejected layers are filters of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions.keys import surrogate_key
from medallion.functions.numeric import null_unless_positive, to_decimal, to_int, zero_if_null
from medallion.functions.temporal import duration_minutes, year_month
from medallion.functions.text import clean_label, flag_to_boolean, upper_trimmed
from medallion.operators.dedup import (
    COPIES,
    copy_groups,
    expand_ranked_groups,
    flag_first_group,
    flag_later_copies,
    rank_copies,
    split_repeated,
)
from medallion.operators.joins import conform_code, with_membership
from medallion.plans.bronze import bronze_trips
from medallion.plans.inputs import Catalogs
from medallion.plans.trip_schema import (
    CONFORMED_COLUMNS,
    LINEAGE,
    MAX_TRIP_MILES,
    MAX_TRIP_MINUTES,
    STAGED_COLUMNS,
    STANDARDIZED,
    TRIP_KEY_COLUMNS,
    UNKNOWN_PAYMENT_TYPE,
    UNKNOWN_RATE_CODE,
    UNKNOWN_VENDOR,
    VALID_COLUMNS,
    ZERO_FILLED,
)

# Copies of a trip rank by load recency, then file name.
COPY_ORDER_COLUMNS = ["_loaded_at", "_source_file"]
# Copies of a trip are equal in these columns, and different trips hardly ever are.
TELLING_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "vendor_id", "rate_code_id",
    "payment_type_id", "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
]
# Where a landing row is stored; rows that have it are classified without being moved.
PLACE = "_place"


def copy_order(adopted: Sequence[str] = ()) -> list[Column]:
    """The copy loaded last comes first; copies that differ in adopted columns only come by falling values."""
    by_load = [F.col("_loaded_at").desc_nulls_last(), F.col("_source_file").asc_nulls_first()]
    return by_load + [F.col(name).desc_nulls_last() for name in adopted]


def _typed(raw: str, data_type: str) -> Column:
    c = F.col(raw)
    if data_type == "int":
        return to_int(c)
    if data_type.startswith("decimal"):
        return to_decimal(c)
    return c


def standardize_trips(bronze: DataFrame, adopted: Sequence[str] = ()) -> DataFrame:
    """Descriptive names and exact types; text trimmed and upper-cased.

    ``adopted`` names source columns that pass through all layers unchanged.

    Codes, counts and zone ids become int; money and distance decimal(10,2).
    An empty request source becomes NULL.  Nothing is conformed yet.
    """
    cols = []
    for raw, new, data_type in STANDARDIZED:
        if new == "store_and_fwd_flag":
            cols.append(upper_trimmed(F.col(raw)).alias(new))
        elif new == "request_source":
            cols.append(upper_trimmed(F.col(raw), empty_as_null=True).alias(new))
        else:
            cols.append(_typed(raw, data_type).alias(new))
    return bronze.select(*cols, *LINEAGE, *adopted)


def conform_trips(standardized: DataFrame, catalogs: Catalogs, adopted: Sequence[str] = ()) -> DataFrame:
    """Identify and conform standardized trips against the catalogs.

    The trip key is hashed from the 21 typed business columns before any code
    or charge replacement, so copies of a trip share it.  Codes missing from
    their catalog become the Unknown member; zone ids are flagged as known or
    not; NULL charges become 0; a non-positive passenger count becomes NULL.
    Catalogs are left joins, broadcast while their measured size is within
    bounds, which keeps conforming a single map-only stage.
    """
    df = standardized.withColumn("trip_id", surrogate_key(standardized, TRIP_KEY_COLUMNS))
    for column, catalog, unknown in (
        ("vendor_id", "taxi_vendors", UNKNOWN_VENDOR),
        ("rate_code_id", "rate_codes", UNKNOWN_RATE_CODE),
        ("payment_type_id", "payment_types", UNKNOWN_PAYMENT_TYPE),
    ):
        df = conform_code(df, column, catalogs.keys(catalog), unknown, catalogs.unique_keys(catalog))
    for column, flag in (
        ("pickup_location_id", "is_known_pickup_location"),
        ("dropoff_location_id", "is_known_dropoff_location"),
    ):
        df = with_membership(df, F.col(column), catalogs.keys("zone_catalog"), flag, catalogs.unique_keys("zone_catalog"))
    df = (
        df.withColumn("passenger_count", null_unless_positive(F.col("passenger_count")))
        .withColumn("is_store_and_forward", flag_to_boolean(F.col("store_and_fwd_flag")))
        .withColumn("is_fare_reliable", F.coalesce(F.col("fare_amount") >= 0, F.lit(False)))
        .withColumn("trip_duration_minutes", duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")))
    )
    for charge in ZERO_FILLED:
        df = df.withColumn(charge, zero_if_null(F.col(charge)))
    return df.select(*CONFORMED_COLUMNS, *adopted)


def conformed_from_landing(landing: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Bronze, standardize and conform in one lazy plan; the rows' places are kept, if they have any."""
    kept = [PLACE] if PLACE in landing.columns else []
    return conform_trips(standardize_trips(bronze_trips(landing), kept), catalogs, kept)


def early_rejection(max_minutes: int = MAX_TRIP_MINUTES, max_miles: int = MAX_TRIP_MILES) -> Column:
    """The first of rules 1-9 a conformed row matches, else NULL.

    A rule whose test is NULL does not match.  Rule 10 (duplicate) needs the
    other copies of the trip and is applied by :func:`classify_rejections`.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    distance, total = F.col("trip_distance"), F.col("total_amount")
    rules = [
        (pickup.isNull() | dropoff.isNull(), "missing_timestamp"),
        (year_month(pickup) != F.col("_source_period"), "pickup_outside_file_period"),
        (dropoff <= pickup, "non_positive_duration"),
        (F.col("trip_duration_minutes") > max_minutes, "duration_over_limit"),
        (distance.isNull() | (distance < 0), "invalid_distance"),
        (distance > max_miles, "distance_over_limit"),
        (total.isNull() | (total <= 0), "non_positive_total_amount"),
        (F.col("fare_amount").isNull(), "missing_fare_amount"),
        (~F.col("is_known_pickup_location") | ~F.col("is_known_dropoff_location"), "unknown_location"),
    ]
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def rule_groups(conformed: DataFrame, **limits) -> DataFrame:
    """Identical conformed rows collapsed with a count and their rule 1-9 reason.

    Rows with the same trip key have equal business columns; with equal file
    and load instant they are equal in every column, hence equal in rules 1-9
    too.  So classification works on groups of identical rows: the group that
    ranks first for its trip keeps one valid row (unless a rule 1-9 rejects
    it) and every other copy is a duplicate.
    """
    return copy_groups(conformed.withColumn("_early", early_rejection(**limits)))


def rank_groups(groups: DataFrame, within_period: bool = False, adopted: Sequence[str] = ()) -> DataFrame:
    """Flag the group that ranks first among the copies of its trip."""
    keys = ["trip_id", "_source_period"] if within_period else ["trip_id"]
    return flag_first_group(groups, keys, copy_order(adopted), "_first")


def _ranked_copy_groups(conformed: DataFrame, within_period: bool, **limits) -> DataFrame:
    return rank_groups(rule_groups(conformed, **limits), within_period)


def _outcome(reason: Column, n: Column) -> Column:
    """``n`` output rows that carry ``reason``."""
    return F.struct(reason.cast("string").alias("_reason"), n.cast("long").alias("_n"))


def group_outcomes(ranked: DataFrame, adopted: Sequence[str] = ()) -> DataFrame:
    """Each ranked group as (row template, reason, number of rows)."""
    early, first, copies = F.col("_early"), F.col("_first"), F.col(COPIES)
    outcomes = (
        F.when(early.isNotNull(), F.array(_outcome(early, copies)))
        .when(first, F.array(_outcome(F.lit(None), F.lit(1)), _outcome(F.lit("duplicate"), copies - 1)))
        .otherwise(F.array(_outcome(F.lit("duplicate"), copies)))
    )
    return ranked.select(*CONFORMED_COLUMNS, *adopted, F.inline(outcomes)).where(F.col("_n") > 0)


def classify_groups(groups: DataFrame, within_period: bool = False, adopted: Sequence[str] = ()) -> DataFrame:
    """Staged rows from unranked copy groups: rank, then expand.

    Only trips owning a very large copy group are ranked a second time, for
    their chunked expansion; every other group is ranked once.
    """
    keys = ["trip_id", "_source_period"] if within_period else ["trip_id"]
    rows = expand_ranked_groups(groups, keys, lambda g: group_outcomes(rank_groups(g, within_period, adopted), adopted), "_n")
    return rows.select(*CONFORMED_COLUMNS, F.col("_reason").alias("rejection_reason"), *adopted)


def _marked_copies(conformed: DataFrame, within_period: bool, adopted: Sequence[str] = ()) -> DataFrame | None:
    """Rows in place, with ``_later`` for all copies of a trip but the first; None if that can't be told in place."""
    if PLACE not in conformed.columns:
        return None
    keys = ["trip_id", "_source_period"] if within_period else ["trip_id"]
    return flag_later_copies(conformed, TELLING_COLUMNS, keys, copy_order(adopted), [*COPY_ORDER_COLUMNS, *adopted], PLACE, "_later")


def classify_rejections(
    conformed: DataFrame,
    within_period: bool = False,
    adopted: Sequence[str] = (),
    gather: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **limits,
) -> DataFrame:
    """Every conformed row with its first matching rejection reason, or NULL.

    Duplicates rank all copies of a trip (``within_period`` confines ranking
    to one file period) by load recency, then file name, including copies
    that an earlier rule rejects.  Rows with a ``PLACE`` are classified where they are
    read, and so are all trips without copies; ``gather`` may rearrange the rows of the
    others, which were moved.
    """
    marked = _marked_copies(conformed, within_period, adopted)
    if marked is not None:
        reason = F.coalesce(early_rejection(**limits), F.when(F.col("_later"), F.lit("duplicate")))
        return marked.select(*CONFORMED_COLUMNS, reason.alias("rejection_reason"), *adopted)
    single, repeated = split_repeated(conformed, TELLING_COLUMNS)
    return classify_apart(single, repeated, within_period, adopted, gather, **limits)


def classify_apart(
    single: DataFrame | None,
    repeated: DataFrame,
    within_period: bool = False,
    adopted: Sequence[str] = (),
    gather: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **limits,
) -> DataFrame:
    """:func:`classify_rejections` for trips without copies (if set apart) and all others."""
    ranked = gather(classify_groups(rule_groups(repeated, **limits), within_period, adopted))
    if single is None:
        return ranked
    reason = early_rejection(**limits).alias("rejection_reason")
    return single.select(*CONFORMED_COLUMNS, reason, *adopted).unionByName(ranked)


def valid_from_conformed(conformed: DataFrame, within_period: bool = False, **limits) -> DataFrame:
    """The valid rows of :func:`classify_rejections` without expanding copies.

    A valid row is the single first copy of a trip that no rule rejects, so
    the filter runs on the collapsed groups directly, or on the rows in place.
    """
    marked = _marked_copies(conformed, within_period)
    if marked is not None:
        return marked.where(early_rejection(**limits).isNull() & ~F.col("_later")).select(*VALID_COLUMNS)
    single, repeated = split_repeated(conformed, TELLING_COLUMNS)
    ranked = _ranked_copy_groups(repeated, within_period, **limits)
    kept = ranked.where(F.col("_first") & F.col("_early").isNull()).select(*VALID_COLUMNS)
    if single is None:
        return kept
    return single.where(early_rejection(**limits).isNull()).select(*VALID_COLUMNS).unionByName(kept)


def valid_trips(staged: DataFrame, adopted: Sequence[str] = ()) -> DataFrame:
    """Staged rows without a rejection reason, minus the audit columns."""
    return staged.where(F.col("rejection_reason").isNull()).select(*VALID_COLUMNS, *adopted)


def rejected_trips(staged: DataFrame, adopted: Sequence[str] = ()) -> DataFrame:
    """Staged rows with a rejection reason, all columns, repeats kept."""
    return staged.where(F.col("rejection_reason").isNotNull()).select(*STAGED_COLUMNS, *adopted)


def mark_duplicates(conformed: DataFrame) -> DataFrame:
    """Each row's position among copies of its trip (1 = the one kept)."""
    return rank_copies(conformed, ["trip_id"], copy_order(), COPY_ORDER_COLUMNS, "dup_rank").select(
        "trip_id", "dup_rank", "_source_file", "_loaded_at"
    )


def cross_file_copies(conformed: DataFrame) -> DataFrame:
    """Trips found in two or more distinct files, with where the copies landed.

    Works on copy groups: per trip, count distinct files and copies, take the
    file of the first-ranked group, and whether that group passes rules 1-9
    (then one of the trip's rows stays valid).  Copies from one load of a file are
    equal, so only the columns that tell this are moved.
    """
    _, repeated = split_repeated(conformed, TELLING_COLUMNS)
    told = [year_month(F.col("pickup_datetime")).alias("pickup_period"), early_rejection().alias("_early")]
    ranked = rank_groups(copy_groups(repeated.select("trip_id", *COPY_ORDER_COLUMNS, *told)))
    per_trip = ranked.groupBy("trip_id").agg(
        F.count_distinct("_source_file").alias("files"),
        F.sum(COPIES).cast("long").alias("copies"),
        F.max_by("_source_file", F.col("_first").cast("int")).alias("first_file"),
        F.max("pickup_period").alias("pickup_period"),
        F.max(F.col("_first") & F.col("_early").isNull()).alias("kept_valid"),
    )
    return per_trip.where(F.col("files") >= 2).select(
        "trip_id", F.col("files").cast("long").alias("files"), "copies", "first_file", "pickup_period", "kept_valid"
    )


def silver_zones(zone_catalog: DataFrame) -> DataFrame:
    """Zone labels trimmed, with NULL, empty and exactly 'N/A' as 'Unknown'."""
    return zone_catalog.select(
        F.col("location_id").cast("int").alias("location_id"),
        clean_label(F.col("borough")).alias("borough"),
        clean_label(F.col("zone")).alias("zone"),
        clean_label(F.col("service_zone")).alias("service_zone"),
    )
