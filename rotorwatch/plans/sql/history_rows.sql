-- The raw rows that arrived before the stream went live.
SELECT * FROM raw_rows WHERE received_at < '2025-10-14'
