-- Keyed and conformed trips: the key hashes the 21 typed columns before any replacement.
SELECT md5(concat_ws(chr(31),
           coalesce(CAST(vendor_id AS VARCHAR), '~'),
           coalesce(CAST(pickup_datetime AS VARCHAR), '~'),
           coalesce(CAST(dropoff_datetime AS VARCHAR), '~'),
           coalesce(CAST(passenger_count AS VARCHAR), '~'),
           coalesce(CAST(trip_distance AS VARCHAR), '~'),
           coalesce(CAST(rate_code_id AS VARCHAR), '~'),
           coalesce(CAST(length(store_and_fwd_flag) AS VARCHAR) || ':' || store_and_fwd_flag, '~'),
           coalesce(CAST(pickup_location_id AS VARCHAR), '~'),
           coalesce(CAST(dropoff_location_id AS VARCHAR), '~'),
           coalesce(CAST(payment_type_id AS VARCHAR), '~'),
           coalesce(CAST(fare_amount AS VARCHAR), '~'),
           coalesce(CAST(extra_amount AS VARCHAR), '~'),
           coalesce(CAST(mta_tax_amount AS VARCHAR), '~'),
           coalesce(CAST(tip_amount AS VARCHAR), '~'),
           coalesce(CAST(tolls_amount AS VARCHAR), '~'),
           coalesce(CAST(improvement_surcharge_amount AS VARCHAR), '~'),
           coalesce(CAST(congestion_surcharge_amount AS VARCHAR), '~'),
           coalesce(CAST(airport_fee_amount AS VARCHAR), '~'),
           coalesce(CAST(cbd_congestion_fee_amount AS VARCHAR), '~'),
           coalesce(CAST(total_amount AS VARCHAR), '~'),
           coalesce(CAST(length(request_source) AS VARCHAR) || ':' || request_source, '~'))) AS trip_id,
       CASE WHEN coalesce(vendor_id IN (SELECT CAST(vendor_id AS INTEGER) FROM taxi_vendors), false)
            THEN vendor_id ELSE 99 END AS vendor_id,
       pickup_datetime, dropoff_datetime,
       CASE WHEN passenger_count > 0 THEN passenger_count END AS passenger_count,
       trip_distance,
       CASE WHEN coalesce(rate_code_id IN (SELECT CAST(rate_code_id AS INTEGER) FROM rate_codes), false)
            THEN rate_code_id ELSE 99 END AS rate_code_id,
       CASE WHEN store_and_fwd_flag = 'Y' THEN true WHEN store_and_fwd_flag = 'N' THEN false END AS is_store_and_forward,
       pickup_location_id, dropoff_location_id,
       CASE WHEN coalesce(payment_type_id IN (SELECT CAST(payment_type_id AS INTEGER) FROM payment_types), false)
            THEN payment_type_id ELSE 5 END AS payment_type_id,
       fare_amount,
       CAST(coalesce(extra_amount, 0) AS DECIMAL(10,2)) AS extra_amount,
       CAST(coalesce(mta_tax_amount, 0) AS DECIMAL(10,2)) AS mta_tax_amount,
       CAST(coalesce(tip_amount, 0) AS DECIMAL(10,2)) AS tip_amount,
       CAST(coalesce(tolls_amount, 0) AS DECIMAL(10,2)) AS tolls_amount,
       CAST(coalesce(improvement_surcharge_amount, 0) AS DECIMAL(10,2)) AS improvement_surcharge_amount,
       CAST(coalesce(congestion_surcharge_amount, 0) AS DECIMAL(10,2)) AS congestion_surcharge_amount,
       CAST(coalesce(airport_fee_amount, 0) AS DECIMAL(10,2)) AS airport_fee_amount,
       CAST(coalesce(cbd_congestion_fee_amount, 0) AS DECIMAL(10,2)) AS cbd_congestion_fee_amount,
       total_amount,
       coalesce(fare_amount >= 0, false) AS is_fare_reliable,
       request_source,
       CAST(round(CAST(date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS DOUBLE) / 60, 2) AS DECIMAL(12,2)) AS trip_duration_minutes,
       coalesce(pickup_location_id IN (SELECT CAST(location_id AS INTEGER) FROM zone_catalog), false) AS is_known_pickup_location,
       coalesce(dropoff_location_id IN (SELECT CAST(location_id AS INTEGER) FROM zone_catalog), false) AS is_known_dropoff_location,
       _source_file, _source_period, _loaded_at
FROM standardized_trips
