SELECT _source_period, count(*) AS rows, count(*) FILTER (WHERE vendor_id = 99) AS unknown_vendor,
       count(*) FILTER (WHERE rate_code_id = 99) AS unknown_rate_code, count(*) FILTER (WHERE payment_type_id = 5) AS unknown_payment
FROM conformed_trips GROUP BY 1
