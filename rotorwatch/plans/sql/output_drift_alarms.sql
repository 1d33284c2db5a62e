-- The cumulative shortfall, one period at a time.
-- using: settings = settings_six_hourly
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY period_start) AS step
    FROM fleet_anomaly_flags
), walk(turbine_id, step, drift) AS (
    SELECT DISTINCT turbine_id, 0::BIGINT, 0::DOUBLE FROM series
    UNION ALL
    SELECT s.turbine_id, s.step, greatest(0, if(drift > 5, 0, drift) - z_score - 0.5)
    FROM walk w
    JOIN series s ON s.turbine_id = w.turbine_id AND s.step = w.step + 1
)
SELECT turbine_id, period_start, z_score, drift, drift > 5 AS is_alarm
FROM series
JOIN walk USING (turbine_id, step)
