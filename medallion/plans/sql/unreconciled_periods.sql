SELECT coalesce(s.p, g.p) AS _source_period, s.n AS silver_trips, g.n AS gold_trips,
       CAST(s.r AS DECIMAL(20,2)) AS silver_revenue, CAST(g.r AS DECIMAL(20,2)) AS gold_revenue
FROM (SELECT _source_period AS p, count(*) AS n, sum(total_amount) AS r FROM valid_trips GROUP BY 1) s
FULL JOIN (SELECT _source_period AS p, count(*) AS n, sum(total_amount) AS r FROM fct_trips GROUP BY 1) g ON s.p = g.p
WHERE s.n IS DISTINCT FROM g.n OR s.r IS DISTINCT FROM g.r
