-- The latest reading under three hours old at each whole hour.
SELECT
    turbine_id,
    grid_ts,
    max(event_ts) AS source_ts,
    arg_max(power_output_mw, event_ts) AS power_output_mw
FROM (
    SELECT *, date_trunc('hour', event_ts) + to_hours(unnest([0, 1, 2, 3])) AS grid_ts
    FROM cleaned_rows
)
WHERE event_ts <= grid_ts AND grid_ts < event_ts + INTERVAL 3 HOUR
GROUP BY ALL
