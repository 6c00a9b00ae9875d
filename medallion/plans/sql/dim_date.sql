-- One row per calendar day of 2025-2027 with holiday flags.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name,
       strftime(d, '%Y-%m') AS year_month,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       strftime(d, '%a') AS day_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       isodow(d) >= 6 AS is_weekend,
       h.holiday_date IS NOT NULL AS is_holiday,
       h.holiday_name
FROM (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS DATE) AS d) days
LEFT JOIN holiday_calendar h ON h.holiday_date = days.d
