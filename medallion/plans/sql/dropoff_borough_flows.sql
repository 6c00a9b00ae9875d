SELECT pl.borough AS pickup_borough, dl.borough AS dropoff_borough, count(*) AS trips,
       CAST(avg(f.trip_duration_minutes) AS DOUBLE) AS avg_duration_minutes, CAST(avg(f.trip_distance) AS DOUBLE) AS avg_distance_mi
FROM fct_trips f JOIN dim_location pl ON pl.location_key = f.pickup_location_key
JOIN dim_location dl ON dl.location_key = f.dropoff_location_key GROUP BY 1, 2
