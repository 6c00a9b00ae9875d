-- Both delivered files with their file names and the load instant.
SELECT * FROM landing_after_both
WHERE _source_file IN ('yellow/yellow_tripdata_2025-02.parquet', 'yellow/yellow_tripdata_2026-08.parquet')
