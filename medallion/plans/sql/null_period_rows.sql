SELECT * FROM bronze_trips WHERE _source_period IS NULL
