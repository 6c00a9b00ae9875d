-- Landed rows plus the first YYYY-MM of the file path (NULL when none).
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
       request_source, _source_file,
       nullif(regexp_extract(_source_file, '[0-9]{4}-[0-9]{2}'), '') AS _source_period,
       _loaded_at
FROM landing_rows
