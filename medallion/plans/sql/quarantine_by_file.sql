SELECT s._source_file, s.rejection_reason, count(*) AS rows_rejected,
       CAST(count(*) AS DOUBLE) / max(t.n) AS share
FROM staged_trips s JOIN (SELECT _source_file, count(*) AS n FROM staged_trips GROUP BY 1) t USING (_source_file)
WHERE s.rejection_reason IS NOT NULL GROUP BY 1, 2
