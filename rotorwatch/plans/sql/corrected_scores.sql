-- The scores after all corrections.
-- using: cleaned_rows = corrected_cleaned_rows
SELECT * FROM fleet_anomaly_flags
