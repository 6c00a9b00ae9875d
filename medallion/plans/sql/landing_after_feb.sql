-- The landing table after the corrected 2025-02 file replaced its rows.
SELECT * FROM trip_raw WHERE _source_file <> 'yellow/yellow_tripdata_2025-02.parquet'
UNION ALL
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
       CAST(NULL AS VARCHAR) AS request_source, 'yellow/yellow_tripdata_2025-02.parquet' AS _source_file,
       TIMESTAMPTZ '2027-01-05 03:00:00+00' AS _loaded_at
FROM trip_drop_legacy
