SELECT 'dim_date' AS dimension, count(*) AS row_count, count(DISTINCT date_key) AS distinct_keys FROM dim_date
UNION ALL SELECT 'dim_time', count(*), count(DISTINCT time_key) FROM dim_time
UNION ALL SELECT 'dim_location', count(*), count(DISTINCT location_key) FROM dim_location
UNION ALL SELECT 'dim_vendor', count(*), count(DISTINCT vendor_id) FROM taxi_vendors
UNION ALL SELECT 'dim_rate_code', count(*), count(DISTINCT rate_code_id) FROM rate_codes
UNION ALL SELECT 'dim_payment_type', count(*), count(DISTINCT payment_type_id) FROM payment_types
