SELECT _source_period, rejection_reason, count(*) AS rows_rejected FROM staged_trips
WHERE rejection_reason IS NOT NULL GROUP BY 1, 2
