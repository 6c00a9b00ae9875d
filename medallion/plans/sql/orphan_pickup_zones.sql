SELECT pickup_location_id, count(*) AS violating_rows FROM conformed_trips
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM silver_zones)
GROUP BY 1
