-- Every raw row with its key and the validity of its measures.
SELECT
    * REPLACE (trim(turbine_id, ' ') AS turbine_id),
    timezone('UTC', CASE
        WHEN regexp_full_match(
            "timestamp",
            ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                || ' *([+-]\d\d(:?\d\d)?|[A-Z][\w/+:-]*) *'
        )
            THEN try_cast(trim("timestamp") AS TIMESTAMPTZ)
        WHEN regexp_full_match(
            "timestamp", ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)? *'
        )
            THEN timezone(
                (SELECT time_zone FROM settings), try_cast(trim("timestamp") AS TIMESTAMP)
            )
    END) AS event_ts,
    CASE WHEN isfinite(power_output_mw) THEN power_output_mw END AS finite_mw,
    coalesce(finite_mw >= 0, false) AS power_ok,
    coalesce(wind_speed BETWEEN 0 AND 75, false) AS speed_ok,
    coalesce(wind_direction >= 0 AND wind_direction < 360, false) AS direction_ok
FROM raw_rows
