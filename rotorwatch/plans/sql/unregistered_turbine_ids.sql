-- The ids that the register lacks.
SELECT
    *,
    (
        SELECT min(t.turbine_id)
        FROM turbines t
        WHERE upper(regexp_replace(t.turbine_id, '[^A-Za-z0-9]', '', 'g'))
            = nullif(upper(regexp_replace(u.turbine_id, '[^A-Za-z0-9]', '', 'g')), '')
    ) AS likely_id
FROM (
    SELECT
        turbine_id, count(*) AS reading_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM standardise_readings
    ANTI JOIN turbines USING (turbine_id)
    GROUP BY ALL
) u
