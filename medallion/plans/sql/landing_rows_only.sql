-- The landing rows themselves, as the landing table stores them.
SELECT * FROM landing_rows
