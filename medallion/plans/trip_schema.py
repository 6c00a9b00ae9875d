"""Trip domain declarations: landing schema, renames, catalogs and rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 business columns of the landing table, in landing order.
LANDING_BUSINESS = T.StructType(
    [
        T.StructField("vendorid", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecodeid", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("request_source", T.StringType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    LANDING_BUSINESS.fields
    + [T.StructField("_source_file", T.StringType()), T.StructField("_loaded_at", T.TimestampType())]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]
BRONZE_COLUMNS = [f.name for f in LANDING_BUSINESS.fields] + ["_source_file", "_source_period", "_loaded_at"]

# Landing name -> standardized name and type, in standardized order.
MONEY = "decimal(10,2)"
STANDARDIZED = [
    ("vendorid", "vendor_id", "int"),
    ("tpep_pickup_datetime", "pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", MONEY),
    ("ratecodeid", "rate_code_id", "int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("pulocationid", "pickup_location_id", "int"),
    ("dolocationid", "dropoff_location_id", "int"),
    ("payment_type", "payment_type_id", "int"),
    ("fare_amount", "fare_amount", MONEY),
    ("extra", "extra_amount", MONEY),
    ("mta_tax", "mta_tax_amount", MONEY),
    ("tip_amount", "tip_amount", MONEY),
    ("tolls_amount", "tolls_amount", MONEY),
    ("improvement_surcharge", "improvement_surcharge_amount", MONEY),
    ("congestion_surcharge", "congestion_surcharge_amount", MONEY),
    ("airport_fee", "airport_fee_amount", MONEY),
    ("cbd_congestion_fee", "cbd_congestion_fee_amount", MONEY),
    ("total_amount", "total_amount", MONEY),
    ("request_source", "request_source", "string"),
]
LINEAGE = ["_source_file", "_source_period", "_loaded_at"]
# The typed business columns the trip key is computed from, in order.
TRIP_KEY_COLUMNS = [new for _, new, _ in STANDARDIZED]

AMOUNTS = [
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
    "total_amount",
]
# Charges whose NULL means "not charged"; fare and total stay NULL.
ZERO_FILLED = [a for a in AMOUNTS if a not in ("fare_amount", "total_amount")]

CONFORMED_COLUMNS = (
    [
        "trip_id",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "rate_code_id",
        "is_store_and_forward",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type_id",
    ]
    + AMOUNTS
    + [
        "is_fare_reliable",
        "request_source",
        "trip_duration_minutes",
        "is_known_pickup_location",
        "is_known_dropoff_location",
    ]
    + LINEAGE
)
STAGED_COLUMNS = CONFORMED_COLUMNS + ["rejection_reason"]
VALID_COLUMNS = [
    c for c in CONFORMED_COLUMNS if c not in ("is_known_pickup_location", "is_known_dropoff_location")
]

FACT_COLUMNS = (
    [
        "trip_id",
        "pickup_date_key",
        "pickup_time_key",
        "dropoff_date_key",
        "dropoff_time_key",
        "pickup_location_key",
        "dropoff_location_key",
        "vendor_key",
        "rate_code_key",
        "payment_type_key",
        "pickup_datetime",
        "dropoff_datetime",
        "is_store_and_forward",
        "request_source",
        "is_fare_reliable",
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "avg_speed_mph",
    ]
    + AMOUNTS
    + ["_source_period", "_loaded_at"]
)

# Catalogs with their declared types; the first column is the key.
CATALOG_SCHEMAS = {
    "zone_catalog": T.StructType(
        [
            T.StructField("location_id", T.IntegerType()),
            T.StructField("borough", T.StringType()),
            T.StructField("zone", T.StringType()),
            T.StructField("service_zone", T.StringType()),
        ]
    ),
    "taxi_vendors": T.StructType(
        [T.StructField("vendor_id", T.IntegerType()), T.StructField("vendor_name", T.StringType())]
    ),
    "rate_codes": T.StructType(
        [T.StructField("rate_code_id", T.IntegerType()), T.StructField("rate_code_name", T.StringType())]
    ),
    "payment_types": T.StructType(
        [T.StructField("payment_type_id", T.IntegerType()), T.StructField("payment_type_name", T.StringType())]
    ),
    "holiday_calendar": T.StructType(
        [T.StructField("holiday_date", T.DateType()), T.StructField("holiday_name", T.StringType())]
    ),
}

# Unknown members that off-catalog or missing codes are mapped to.
UNKNOWN_VENDOR = 99
UNKNOWN_RATE_CODE = 99
UNKNOWN_PAYMENT_TYPE = 5

# Rejection thresholds.
MAX_TRIP_MINUTES = 1440
MAX_TRIP_MILES = 500

# Rejection reasons in rule order; a row takes the first one it matches.
REJECTION_REASONS = [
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
]

# Calendar bounds of the date dimension, both included.
CALENDAR_START = "2025-01-01"
CALENDAR_END = "2027-12-31"

# File naming of the monthly deliveries, relative to the landing root.
TRIP_FILE_TEMPLATE = "yellow/yellow_tripdata_{period}.parquet"
ZONE_SOURCE_FILE = "taxi_zone_lookup.csv"
