-- What the three tables hold after a load of the CSV exports alone.
-- using: raw_rows = export_rows
SELECT
    table_name,
    partition_date,
    count(*) AS row_count,
    count(DISTINCT turbine_id) AS turbine_count,
    max(power) AS max_power_mw
FROM (
    SELECT 'cleaned_measurements', event_date, turbine_id, power_output_mw FROM cleaned_rows
    UNION ALL SELECT 'turbine_summary', period_date, turbine_id, max_power_mw FROM period_summary
    UNION ALL
    SELECT 'turbine_anomalies', period_date, turbine_id, max_power_mw FROM fleet_anomaly_flags
) AS stored(table_name, partition_date, turbine_id, power)
GROUP BY ALL
