SELECT _source_period, vendor_id, count(*) AS trips, count(*) FILTER (WHERE NOT is_fare_reliable) AS unreliable_trips,
       CAST(count(*) FILTER (WHERE NOT is_fare_reliable) AS DOUBLE) / count(*) AS unreliable_share
FROM valid_trips GROUP BY 1, 2
