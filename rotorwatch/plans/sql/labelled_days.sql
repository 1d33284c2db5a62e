-- Each scored day, and whether a fault ticket covers some of it.
SELECT turbine_id, period_start, z_score, count(*) FILTER (ticket_type = 'fault') > 0 AS is_faulty
FROM fleet_anomaly_flags
LEFT JOIN ticket_cover USING (turbine_id, period_start)
GROUP BY ALL
