SELECT year_month, CAST(zone_rank AS INTEGER) AS zone_rank, location_key, zone, trips FROM (
  SELECT c.*, l.zone, row_number() OVER (PARTITION BY c.year_month ORDER BY c.trips DESC, c.location_key) AS zone_rank
  FROM (SELECT d.year_month, f.pickup_location_key AS location_key, count(*) AS trips
        FROM fct_trips f JOIN dim_date d ON d.date_key = f.pickup_date_key GROUP BY 1, 2) c
  JOIN dim_location l USING (location_key)) WHERE zone_rank <= 10
