-- Conformed trips with the first of rules 1-9 they match and their copy rank.
SELECT *,
       CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_timestamp'
            WHEN strftime(pickup_datetime, '%Y-%m') <> _source_period THEN 'pickup_outside_file_period'
            WHEN dropoff_datetime <= pickup_datetime THEN 'non_positive_duration'
            WHEN trip_duration_minutes > 1440 THEN 'duration_over_limit'
            WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'invalid_distance'
            WHEN trip_distance > 500 THEN 'distance_over_limit'
            WHEN total_amount IS NULL OR total_amount <= 0 THEN 'non_positive_total_amount'
            WHEN fare_amount IS NULL THEN 'missing_fare_amount'
            WHEN NOT is_known_pickup_location OR NOT is_known_dropoff_location THEN 'unknown_location'
       END AS early_reason,
       row_number() OVER (PARTITION BY trip_id ORDER BY _loaded_at DESC NULLS LAST, _source_file ASC NULLS FIRST) AS copy_rank,
       row_number() OVER (PARTITION BY trip_id, _source_period ORDER BY _loaded_at DESC NULLS LAST, _source_file ASC NULLS FIRST) AS period_copy_rank
FROM conformed_trips
