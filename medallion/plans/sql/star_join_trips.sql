SELECT f.trip_id, pd.year_month AS pickup_year_month, pd.day_name AS pickup_day_name, pd.is_weekend AS pickup_is_weekend,
       pd.is_holiday AS pickup_is_holiday, pt.day_part AS pickup_day_part, pt.is_rush_hour AS pickup_is_rush_hour,
       dd.full_date AS dropoff_full_date, dt.time_label AS dropoff_time_label,
       pl.borough AS pickup_borough, pl.zone AS pickup_zone, pl.is_airport AS pickup_is_airport,
       dl.borough AS dropoff_borough, dl.zone AS dropoff_zone, dl.is_airport AS dropoff_is_airport,
       v.vendor_name, r.rate_code_name, p.payment_type_name, f.total_amount, f.is_fare_reliable
FROM fct_trips f
JOIN dim_date pd ON pd.date_key = f.pickup_date_key
JOIN dim_date dd ON dd.date_key = f.dropoff_date_key
JOIN dim_time pt ON pt.time_key = f.pickup_time_key
JOIN dim_time dt ON dt.time_key = f.dropoff_time_key
JOIN dim_location pl ON pl.location_key = f.pickup_location_key
JOIN dim_location dl ON dl.location_key = f.dropoff_location_key
JOIN taxi_vendors v ON CAST(v.vendor_id AS INTEGER) = f.vendor_key
JOIN rate_codes r ON CAST(r.rate_code_id AS INTEGER) = f.rate_code_key
JOIN payment_types p ON CAST(p.payment_type_id AS INTEGER) = f.payment_type_key
