SELECT l.borough AS pickup_borough, t.is_rush_hour, count(*) AS trips, count(f.avg_speed_mph) AS speed_trips,
       CAST(avg(f.avg_speed_mph) AS DOUBLE) AS avg_speed_mph
FROM fct_trips f JOIN dim_time t ON t.time_key = f.pickup_time_key
JOIN dim_location l ON l.location_key = f.pickup_location_key GROUP BY 1, 2
