-- The keys with several copies.
SELECT
    turbine_id,
    event_ts,
    count(*) AS copies,
    count(DISTINCT source_file) AS file_count,
    count(DISTINCT [wind_speed, wind_direction, power_output_mw]) AS variants,
    variants > 1 AS is_conflict,
    min(finite_mw) AS min_power_mw,
    max(finite_mw) AS max_power_mw,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM keyed_rows
GROUP BY turbine_id, event_ts
HAVING copies > 1
