-- Status per requested period of the backfill.
SELECT '2025-02' AS period, 'loaded' AS status, (SELECT count(*) FROM trip_drop_legacy) AS rows_loaded
UNION ALL SELECT '2026-08', 'loaded', (SELECT count(*) FROM trip_drop_current)
UNION ALL SELECT '2026-09', 'missing', CAST(NULL AS BIGINT)
UNION ALL SELECT '2025-13', 'refused', CAST(NULL AS BIGINT)
UNION ALL SELECT '2026-8', 'refused', CAST(NULL AS BIGINT)
