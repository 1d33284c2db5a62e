-- Each cleaned reading with the score of its day.
SELECT turbine_id, event_ts, power_output_mw, source_file, avg_power_mw, z_score, is_anomaly
FROM (SELECT *, event_date AS period_date FROM cleaned_rows)
JOIN fleet_anomaly_flags USING (turbine_id, period_date)
