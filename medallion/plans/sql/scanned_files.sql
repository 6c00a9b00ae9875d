-- Both delivered files on the landing business schema.
SELECT * EXCLUDE (_source_file, _loaded_at) FROM landing_after_both
WHERE _source_file IN ('yellow/yellow_tripdata_2025-02.parquet', 'yellow/yellow_tripdata_2026-08.parquet')
