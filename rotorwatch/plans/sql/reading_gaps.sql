-- The steps of more than one and a half reporting intervals.
SELECT
    turbine_id,
    gap_start,
    gap_end,
    epoch(gap_end - gap_start) AS gap_seconds,
    floor(gap_seconds / expected + 0.5)::BIGINT - 1 AS missed_readings
FROM (
    SELECT
        turbine_id,
        lag(event_ts) OVER (PARTITION BY turbine_id ORDER BY event_ts) AS gap_start,
        event_ts AS gap_end,
        if(report_seconds > 0, report_seconds, 3600) AS expected
    FROM standardise_readings
    LEFT JOIN turbines USING (turbine_id)
)
WHERE gap_seconds > 1.5 * expected
