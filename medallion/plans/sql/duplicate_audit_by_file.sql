SELECT _source_file, count(*) AS rows, count(DISTINCT trip_id) AS distinct_trips,
       count(*) FILTER (WHERE rejection_reason = 'duplicate') AS duplicate_rows
FROM staged_trips GROUP BY 1
