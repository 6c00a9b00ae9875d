-- Renamed and typed trips; doubles become decimals through their shortest text form.
SELECT CAST(round(vendorid) AS INTEGER) AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       CAST(round(passenger_count) AS INTEGER) AS passenger_count,
       CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(10,2)) AS trip_distance,
       CAST(round(ratecodeid) AS INTEGER) AS rate_code_id,
       upper(trim(store_and_fwd_flag, ' ')) AS store_and_fwd_flag,
       CAST(round(pulocationid) AS INTEGER) AS pickup_location_id,
       CAST(round(dolocationid) AS INTEGER) AS dropoff_location_id,
       CAST(round(payment_type) AS INTEGER) AS payment_type_id,
       CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)) AS fare_amount,
       CAST(CAST(extra AS VARCHAR) AS DECIMAL(10,2)) AS extra_amount,
       CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(10,2)) AS mta_tax_amount,
       CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(10,2)) AS tip_amount,
       CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(10,2)) AS tolls_amount,
       CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS improvement_surcharge_amount,
       CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS congestion_surcharge_amount,
       CAST(CAST(airport_fee AS VARCHAR) AS DECIMAL(10,2)) AS airport_fee_amount,
       CAST(CAST(cbd_congestion_fee AS VARCHAR) AS DECIMAL(10,2)) AS cbd_congestion_fee_amount,
       CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
       nullif(upper(trim(request_source, ' ')), '') AS request_source,
       _source_file, _source_period, _loaded_at
FROM bronze_trips
