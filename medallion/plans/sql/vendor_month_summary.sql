SELECT d.year_month, v.vendor_name, count(*) AS trips, count(*) FILTER (WHERE NOT f.is_fare_reliable) AS unreliable_trips,
       CAST(sum(CASE WHEN f.is_fare_reliable THEN f.total_amount END) AS DECIMAL(20,2)) AS reliable_revenue,
       CAST(avg(f.passenger_count) AS DOUBLE) AS avg_passengers
FROM fct_trips f JOIN dim_date d ON d.date_key = f.pickup_date_key
JOIN taxi_vendors v ON CAST(v.vendor_id AS INTEGER) = f.vendor_key GROUP BY 1, 2
