-- The raw rows that had arrived by the time of the first load.
SELECT * FROM raw_rows WHERE received_at < '2025-11-03'
