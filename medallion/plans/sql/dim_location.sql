-- Zones with cleaned labels; airports by zone name.
SELECT location_id AS location_key, borough, zone, service_zone, zone ILIKE '%airport%' AS is_airport
FROM silver_zones
