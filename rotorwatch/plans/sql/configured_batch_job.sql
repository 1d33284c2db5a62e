-- The fleet scores of the CSV exports with other settings.
-- using: raw_rows = export_rows
-- using: settings = settings_new_york
SELECT * FROM fleet_anomaly_flags
