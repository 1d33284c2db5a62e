-- Each turbine's newest reading with valid power.
SELECT
    turbine_id,
    event_ts,
    if(speed_ok, wind_speed, NULL) AS wind_speed,
    if(direction_ok, wind_direction, NULL) AS wind_direction,
    power_output_mw,
    event_ts < max(event_ts) OVER () - INTERVAL 6 HOUR AS is_stale
FROM keyed_rows
WHERE power_ok
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY event_ts DESC, copy_place) = 1
