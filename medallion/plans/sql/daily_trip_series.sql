SELECT d.date_key, CAST(coalesce(x.trips, 0) AS BIGINT) AS trips,
       CAST(coalesce(x.rev, 0) AS DECIMAL(20,2)) AS reliable_revenue, d.is_weekend, d.is_holiday
FROM dim_date d
LEFT JOIN (SELECT pickup_date_key, count(*) AS trips, sum(CASE WHEN is_fare_reliable THEN total_amount END) AS rev
           FROM fct_trips GROUP BY 1) x ON x.pickup_date_key = d.date_key
WHERE d.year_month BETWEEN (SELECT min(_source_period) FROM fct_trips) AND (SELECT max(_source_period) FROM fct_trips)
