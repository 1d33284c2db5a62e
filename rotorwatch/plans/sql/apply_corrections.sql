-- The latest word on each reading, unless it is a delete.
SELECT turbine_id, event_ts, wind_speed, wind_direction, power_output_mw, correction_id
FROM (
    SELECT * FROM standardise_readings
    UNION ALL BY NAME
    SELECT
        * REPLACE (
            trim(turbine_id, ' ') AS turbine_id, make_timestamp(epoch_us(event_ts)) AS event_ts
        )
        RENAME (power_output AS power_output_mw)
    FROM reading_corrections
    WHERE change_type IN ('upsert', 'delete')
)
WHERE turbine_id <> '' AND event_ts IS NOT NULL
QUALIFY change_type IS DISTINCT FROM 'delete'
    AND row_number() OVER (
        PARTITION BY turbine_id, event_ts ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
