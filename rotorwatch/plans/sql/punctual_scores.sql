-- The fleet scores without the late rows.
-- using: raw_rows = punctual_rows
SELECT * FROM fleet_anomaly_flags
