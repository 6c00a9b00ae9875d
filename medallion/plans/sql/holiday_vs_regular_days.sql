SELECT d.is_holiday, d.is_weekend, count(*) AS trips, count(DISTINCT f.pickup_date_key) AS active_days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT f.pickup_date_key) AS trips_per_day,
       CAST(sum(CASE WHEN f.is_fare_reliable THEN f.total_amount END) AS DECIMAL(20,2)) AS reliable_revenue
FROM fct_trips f JOIN dim_date d ON d.date_key = f.pickup_date_key GROUP BY 1, 2
