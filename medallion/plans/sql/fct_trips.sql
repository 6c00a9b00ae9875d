-- Valid trips with arithmetic date and time keys and speed in exact hundredths.
SELECT trip_id,
       CAST(year(pickup_datetime) * 10000 + month(pickup_datetime) * 100 + day(pickup_datetime) AS INTEGER) AS pickup_date_key,
       CAST(hour(pickup_datetime) * 100 + minute(pickup_datetime) AS INTEGER) AS pickup_time_key,
       CAST(year(dropoff_datetime) * 10000 + month(dropoff_datetime) * 100 + day(dropoff_datetime) AS INTEGER) AS dropoff_date_key,
       CAST(hour(dropoff_datetime) * 100 + minute(dropoff_datetime) AS INTEGER) AS dropoff_time_key,
       pickup_location_id AS pickup_location_key, dropoff_location_id AS dropoff_location_key,
       vendor_id AS vendor_key, rate_code_id AS rate_code_key, payment_type_id AS payment_type_key,
       pickup_datetime, dropoff_datetime, is_store_and_forward, request_source, is_fare_reliable,
       passenger_count, trip_distance, trip_duration_minutes,
       CASE WHEN trip_duration_minutes > 0 THEN CAST(
            CAST((12000 * CAST(trip_distance * 100 AS BIGINT) + CAST(trip_duration_minutes * 100 AS BIGINT))
                 // (2 * CAST(trip_duration_minutes * 100 AS BIGINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_speed_mph,
       fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount, improvement_surcharge_amount,
       congestion_surcharge_amount, airport_fee_amount, cbd_congestion_fee_amount, total_amount,
       _source_period, _loaded_at
FROM valid_trips
