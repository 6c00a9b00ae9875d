SELECT * FROM conformed_trips WHERE NOT (dropoff_datetime > pickup_datetime)
