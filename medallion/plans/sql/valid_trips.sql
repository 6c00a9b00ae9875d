-- Staged rows without a reason, minus the audit columns.
SELECT * EXCLUDE (rejection_reason, is_known_pickup_location, is_known_dropoff_location)
FROM staged_trips WHERE rejection_reason IS NULL
