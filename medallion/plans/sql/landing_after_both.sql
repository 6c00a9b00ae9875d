-- The landing table after the 2025-02 and 2026-08 files were loaded.
SELECT * FROM landing_after_feb WHERE _source_file <> 'yellow/yellow_tripdata_2026-08.parquet'
UNION ALL
SELECT CAST(vendorid AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
       trip_distance, CAST(ratecodeid AS DOUBLE), store_and_fwd_flag, CAST(pulocationid AS BIGINT),
       CAST(dolocationid AS BIGINT), payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
       request_source, 'yellow/yellow_tripdata_2026-08.parquet' AS _source_file,
       TIMESTAMPTZ '2027-01-05 03:00:00+00' AS _loaded_at
FROM trip_drop_current
