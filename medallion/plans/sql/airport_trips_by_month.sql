SELECT d.year_month, count(*) AS trips, count(*) FILTER (WHERE pl.is_airport) AS airport_pickups,
       count(*) FILTER (WHERE dl.is_airport) AS airport_dropoffs,
       CAST(sum(f.airport_fee_amount) AS DECIMAL(20,2)) AS airport_fee_total
FROM fct_trips f JOIN dim_date d ON d.date_key = f.pickup_date_key
JOIN dim_location pl ON pl.location_key = f.pickup_location_key
JOIN dim_location dl ON dl.location_key = f.dropoff_location_key GROUP BY 1
