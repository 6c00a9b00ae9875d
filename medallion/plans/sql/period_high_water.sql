SELECT _source_period, count(*) AS rows, max(_loaded_at) AS last_loaded_at FROM bronze_trips GROUP BY 1
