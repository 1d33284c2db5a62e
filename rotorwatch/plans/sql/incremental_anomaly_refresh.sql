-- The scores of a full load.
SELECT * FROM fleet_anomaly_flags
