-- The first twenty flags in the CSV exports.
-- using: raw_rows = export_rows
SELECT *
FROM fleet_anomaly_flags
WHERE is_anomaly
ORDER BY period_start, turbine_id
LIMIT 20
