SELECT _source_file, count(*) AS rows, max(_loaded_at) AS loaded_at FROM trip_raw GROUP BY 1
