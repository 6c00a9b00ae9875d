SELECT d.year_month, f.request_source, count(*) AS trips
FROM fct_trips f JOIN dim_date d ON d.date_key = f.pickup_date_key GROUP BY 1, 2
