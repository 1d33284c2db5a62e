-- The fleet scores of the CSV exports.
-- using: raw_rows = export_rows
SELECT * FROM fleet_anomaly_flags
