SELECT year_month, payment_type_name, trips, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY year_month) AS share
FROM (SELECT d.year_month, p.payment_type_name, count(*) AS trips
      FROM fct_trips f JOIN dim_date d ON d.date_key = f.pickup_date_key
      JOIN payment_types p ON CAST(p.payment_type_id AS INTEGER) = f.payment_type_key GROUP BY 1, 2)
