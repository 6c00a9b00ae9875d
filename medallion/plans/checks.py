"""The warehouse's declared data checks: 91 checks over 19 models.

Counts per layer: source 2, bronze 5, seeds 10, silver 30, gold 42, plus
two custom cross-layer checks (bronze rows conserved in staged; valid staged
trips reconciled with the fact).
"""

from __future__ import annotations

from medallion.operators.quality import Check, check_reconciliation, check_row_conservation

REJECTION_REASONS = (
    "missing_timestamp",
    "pickup_outside_file_period",
    "non_positive_duration",
    "duration_over_limit",
    "invalid_distance",
    "distance_over_limit",
    "non_positive_total_amount",
    "missing_fare_amount",
    "unknown_location",
    "duplicate",
)

# Row-level expressions in declared order (expr1, expr2, expr3).
VALID_EXPRESSIONS = (
    "dropoff_datetime > pickup_datetime",
    "total_amount > 0 and trip_distance >= 0 and (fare_amount >= 0 or not is_fare_reliable)",
    "is_fare_reliable = (fare_amount >= 0)",
)
FACT_EXPRESSIONS = (
    "trip_duration_minutes > 0",
    "total_amount > 0",
    "dropoff_date_key >= pickup_date_key",
)


def _not_null(model: str, *columns: str) -> list[Check]:
    return [Check(model, "not_null", c, column=c) for c in columns]


def _key(model: str, column: str) -> list[Check]:
    return [Check(model, "unique", column, column=column), Check(model, "not_null", column, column=column)]


def _fk(model: str, column: str, parent: str, field: str) -> list[Check]:
    return [
        Check(model, "not_null", column, column=column),
        Check(model, "relationships", column, column=column, parent=parent, parent_field=field),
    ]


def _expressions(model: str, expressions: tuple[str, ...]) -> list[Check]:
    return [Check(model, "expression", f"expr{i}", expression=e) for i, e in enumerate(expressions, start=1)]


def declared_checks() -> list[Check]:
    """All 91 checks in declaration order."""
    checks: list[Check] = []
    checks += _not_null("trip_raw", "_source_file", "_loaded_at")
    checks += _not_null("bronze_trips", "_source_file", "_source_period", "_loaded_at")
    checks += _key("bronze_zones", "location_id")
    for catalog, key in (
        ("zone_catalog", "location_id"),
        ("taxi_vendors", "vendor_id"),
        ("rate_codes", "rate_code_id"),
        ("payment_types", "payment_type_id"),
        ("holiday_calendar", "holiday_date"),
    ):
        checks += _key(catalog, key)
    checks += _not_null("staged_trips", "trip_id", "_source_period")
    checks.append(
        Check("staged_trips", "accepted_values", "rejection_reason", column="rejection_reason", values=REJECTION_REASONS)
    )
    checks += _expressions("valid_trips", VALID_EXPRESSIONS)
    checks += _key("valid_trips", "trip_id")
    checks += _not_null("valid_trips", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes")
    checks += _fk("valid_trips", "vendor_id", "taxi_vendors", "vendor_id")
    checks += _fk("valid_trips", "rate_code_id", "rate_codes", "rate_code_id")
    checks += _fk("valid_trips", "payment_type_id", "payment_types", "payment_type_id")
    checks += _fk("valid_trips", "pickup_location_id", "silver_zones", "location_id")
    checks += _fk("valid_trips", "dropoff_location_id", "silver_zones", "location_id")
    checks += _not_null("valid_trips", "total_amount", "is_fare_reliable", "_source_file", "_loaded_at")
    checks += _not_null("rejected_trips", "rejection_reason")
    checks += _key("silver_zones", "location_id")
    checks += _not_null("silver_zones", "borough", "zone")
    checks += _expressions("fct_trips", FACT_EXPRESSIONS)
    checks += _key("fct_trips", "trip_id")
    for column, parent, field in (
        ("pickup_date_key", "dim_date", "date_key"),
        ("dropoff_date_key", "dim_date", "date_key"),
        ("pickup_time_key", "dim_time", "time_key"),
        ("dropoff_time_key", "dim_time", "time_key"),
        ("pickup_location_key", "dim_location", "location_key"),
        ("dropoff_location_key", "dim_location", "location_key"),
        ("vendor_key", "dim_vendor", "vendor_key"),
        ("rate_code_key", "dim_rate_code", "rate_code_key"),
        ("payment_type_key", "dim_payment_type", "payment_type_key"),
    ):
        checks += _fk("fct_trips", column, parent, field)
    checks += _not_null(
        "fct_trips", "trip_distance", "trip_duration_minutes", "total_amount", "is_fare_reliable", "_source_period"
    )
    checks += _key("dim_date", "date_key")
    checks += _key("dim_time", "time_key")
    checks += _key("dim_location", "location_key")
    checks += _not_null("dim_location", "borough", "zone")
    checks += _key("dim_vendor", "vendor_key")
    checks += _key("dim_rate_code", "rate_code_key")
    checks += _key("dim_payment_type", "payment_type_key")
    checks.append(
        Check(
            "staged_trips",
            "custom",
            "row_conservation",
            custom=lambda t: check_row_conservation(t["bronze_trips"], t["staged_trips"]),
        )
    )
    checks.append(
        Check(
            "fct_trips",
            "custom",
            "reconciliation",
            custom=lambda t: check_reconciliation(t["valid_trips"], t["fct_trips"], "total_amount"),
        )
    )
    return checks
