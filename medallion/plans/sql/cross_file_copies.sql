-- Trips delivered in two or more files.
SELECT trip_id, CAST(count(DISTINCT _source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS copies,
       max(CASE WHEN copy_rank = 1 THEN _source_file END) AS first_file,
       max(strftime(pickup_datetime, '%Y-%m')) AS pickup_period,
       bool_or(copy_rank = 1 AND early_reason IS NULL) AS kept_valid
FROM early_rejections GROUP BY trip_id HAVING count(DISTINCT _source_file) >= 2
