SELECT location_id, borough, zone, service_zone, 'taxi_zone_lookup.csv' AS _source_file FROM zone_catalog
