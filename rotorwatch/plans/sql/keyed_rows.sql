-- The rows with a usable key, each with its place among the copies of that key.
SELECT
    *,
    event_ts::DATE AS event_date,
    row_number() OVER (
        PARTITION BY turbine_id, event_ts
        ORDER BY finite_mw DESC NULLS LAST, wind_speed DESC NULLS LAST,
            wind_direction DESC NULLS LAST, source_file
    ) AS copy_place
FROM parsed_rows
WHERE event_ts IS NOT NULL AND turbine_id <> ''
