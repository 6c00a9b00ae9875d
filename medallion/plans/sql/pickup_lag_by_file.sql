SELECT _source_file, count(*) AS rows,
       count(*) FILTER (WHERE lag > 0) AS earlier_month_rows,
       count(*) FILTER (WHERE lag = 0) AS in_month_rows,
       count(*) FILTER (WHERE lag < 0) AS later_month_rows,
       CAST(max(CASE WHEN lag > 0 THEN lag END) AS INTEGER) AS max_months_late
FROM (SELECT _source_file,
             date_diff('month', date_trunc('month', CAST(tpep_pickup_datetime AS DATE)),
                       CAST(_source_period || '-01' AS DATE)) AS lag
      FROM bronze_trips)
GROUP BY 1
