SELECT _source_period, count(*) AS rows,
       count(*) FILTER (WHERE ratecodeid IS NULL) AS null_rate_code,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS non_positive_duration,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE total_amount <= 0) AS non_positive_total,
       count(*) FILTER (WHERE fare_amount < 0 AND total_amount > 0) AS negative_fare_positive_total,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_trips b2
                                         WHERE b2._source_period IS NOT DISTINCT FROM b._source_period)) AS exact_repeats
FROM bronze_trips b GROUP BY 1
