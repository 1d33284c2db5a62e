-- The defects per hour of arrival.
SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (event_ts IS NULL) AS bad_time,
    count(*) FILTER (coalesce(turbine_id, '') = '') AS blank_id,
    count(*) FILTER (NOT power_ok) AS bad_power,
    count(*) FILTER (NOT speed_ok) AS bad_speed,
    count(*) FILTER (NOT direction_ok) AS bad_direction,
    count(event_ts) FILTER (turbine_id <> '' AND power_ok AND speed_ok AND direction_ok)
        AS sound_rows
FROM parsed_rows
GROUP BY ALL
