-- The runs of six or more equal valid values.
SELECT
    turbine_id, sensor,
    min(event_ts) AS run_start, max(event_ts) AS run_end, count(*) AS reading_count, stuck_value
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY turbine_id, sensor ORDER BY event_ts)
            - row_number() OVER (PARTITION BY turbine_id, sensor, stuck_value ORDER BY event_ts)
            AS run
    FROM (
        SELECT
            turbine_id,
            event_ts,
            unnest(['wind_speed', 'wind_direction']) AS sensor,
            unnest([if(speed_ok, wind_speed, NULL), if(direction_ok, wind_direction, NULL)])
                AS stuck_value
        FROM keyed_rows
        WHERE copy_place = 1
    )
)
WHERE stuck_value IS NOT NULL
GROUP BY turbine_id, sensor, stuck_value, run
HAVING reading_count >= 6
