SELECT * FROM staged_trips WHERE rejection_reason IS NOT NULL
