-- One row per minute of the day.
SELECT CAST(h * 100 + m AS INTEGER) AS time_key, CAST(h AS INTEGER) AS hour, CAST(m AS INTEGER) AS minute,
       lpad(CAST(h AS VARCHAR), 2, '0') || ':' || lpad(CAST(m AS VARCHAR), 2, '0') AS time_label,
       CASE WHEN h BETWEEN 0 AND 5 THEN 'Madrugada' WHEN h BETWEEN 6 AND 11 THEN 'Mañana'
            WHEN h BETWEEN 12 AND 17 THEN 'Tarde' ELSE 'Noche' END AS day_part,
       (h BETWEEN 7 AND 9) OR (h BETWEEN 16 AND 19) AS is_rush_hour
FROM (SELECT i // 60 AS h, i % 60 AS m FROM range(1440) t(i))
