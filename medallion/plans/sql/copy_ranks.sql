-- Each conformed row's rank among the copies of its trip.
SELECT trip_id, CAST(copy_rank AS INTEGER) AS dup_rank, _source_file, _loaded_at FROM early_rejections
