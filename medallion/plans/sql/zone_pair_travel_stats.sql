SELECT pickup_location_key, dropoff_location_key, count(*) AS trips,
       CAST(avg(trip_duration_minutes) AS DOUBLE) AS avg_duration_minutes, CAST(avg(trip_distance) AS DOUBLE) AS avg_distance_mi,
       CAST(avg(avg_speed_mph) AS DOUBLE) AS avg_speed_mph,
       CAST(sum(CASE WHEN is_fare_reliable THEN total_amount END) AS DECIMAL(20,2)) AS reliable_revenue
FROM fct_trips GROUP BY 1, 2
