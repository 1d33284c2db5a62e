-- The runs of idle readings that last two hours or more.
SELECT
    turbine_id,
    min(event_ts) AS episode_start,
    max(event_ts) AS episode_end,
    count(*) AS reading_count,
    avg(wind_speed) AS avg_speed
FROM (
    SELECT
        *,
        count(*) FILTER (NOT is_idle OR after_pause)
            OVER (PARTITION BY turbine_id ORDER BY event_ts) AS episode
    FROM (
        SELECT
            turbine_id, event_ts, wind_speed,
            power_output_mw = 0 AND wind_speed > cut_in_speed AND wind_speed < cut_out_speed
                AS is_idle,
            event_ts
                > lag(event_ts) OVER (PARTITION BY turbine_id ORDER BY event_ts) + INTERVAL 3 HOUR
                AS after_pause
        FROM binned_readings
        JOIN turbine_models USING (model_code)
        WHERE isfinite(cut_in_speed) AND isfinite(cut_out_speed)
    )
)
WHERE is_idle
GROUP BY turbine_id, episode
HAVING episode_end >= episode_start + INTERVAL 2 HOUR
