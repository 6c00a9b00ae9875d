SELECT *, key_nulls = 0 AND key_repeats = 0 AS passed FROM (
-- Rows, NULL keys and repeated keys of each catalog.
SELECT 'zone_catalog' AS catalog, count(*) AS row_count, count(*) - count(location_id) AS key_nulls,
       (SELECT count(*) FROM (SELECT location_id FROM zone_catalog WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS key_repeats FROM zone_catalog
UNION ALL SELECT 'taxi_vendors', count(*), count(*) - count(vendor_id),
       (SELECT count(*) FROM (SELECT vendor_id FROM taxi_vendors WHERE vendor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM taxi_vendors
UNION ALL SELECT 'rate_codes', count(*), count(*) - count(rate_code_id),
       (SELECT count(*) FROM (SELECT rate_code_id FROM rate_codes WHERE rate_code_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM rate_codes
UNION ALL SELECT 'payment_types', count(*), count(*) - count(payment_type_id),
       (SELECT count(*) FROM (SELECT payment_type_id FROM payment_types WHERE payment_type_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM payment_types
UNION ALL SELECT 'holiday_calendar', count(*), count(*) - count(holiday_date),
       (SELECT count(*) FROM (SELECT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM holiday_calendar
)
