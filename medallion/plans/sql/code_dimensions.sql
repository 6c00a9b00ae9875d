SELECT 'dim_vendor' AS dimension, CAST(vendor_id AS INTEGER) AS code_key, vendor_name AS code_name FROM taxi_vendors
UNION ALL SELECT 'dim_rate_code', CAST(rate_code_id AS INTEGER), rate_code_name FROM rate_codes
UNION ALL SELECT 'dim_payment_type', CAST(payment_type_id AS INTEGER), payment_type_name FROM payment_types
