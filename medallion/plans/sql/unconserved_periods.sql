SELECT b._source_period, b.n AS bronze_rows, s.n AS silver_rows
FROM (SELECT _source_period, count(*) AS n FROM bronze_trips GROUP BY 1) b
LEFT JOIN (SELECT _source_period, count(*) AS n FROM staged_trips GROUP BY 1) s ON s._source_period = b._source_period
WHERE b.n IS DISTINCT FROM s.n
