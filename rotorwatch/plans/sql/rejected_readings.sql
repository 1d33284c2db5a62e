-- The rejected rows.
SELECT
    reason, turbine_id, event_ts, wind_speed, wind_direction,
    finite_mw AS power_output_mw,
    if(reason = 'bad_time', "timestamp", NULL) AS raw_time,
    source_file
FROM row_outcomes
WHERE reason IS NOT NULL
