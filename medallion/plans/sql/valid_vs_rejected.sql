SELECT _source_period, count(*) FILTER (WHERE rejection_reason IS NULL) AS valid_rows,
       count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS rejected_rows, count(*) AS total_rows
FROM staged_trips GROUP BY 1
