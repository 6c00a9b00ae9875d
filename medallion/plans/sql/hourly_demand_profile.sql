SELECT d.day_of_week, t.hour, count(*) AS trips,
       CAST(sum(CASE WHEN f.is_fare_reliable THEN f.total_amount END) AS DECIMAL(20,2)) AS reliable_revenue
FROM fct_trips f JOIN dim_date d ON d.date_key = f.pickup_date_key
JOIN dim_time t ON t.time_key = f.pickup_time_key GROUP BY 1, 2
