SELECT request_source AS value, count(*) AS rows FROM conformed_trips
WHERE request_source IS NOT NULL AND request_source NOT IN ('APP', 'STREET HAIL', 'DISPATCH') GROUP BY 1
