-- The runs of instants at most three hours apart.
SELECT
    turbine_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS reading_count
FROM (
    SELECT
        *,
        count(*) FILTER (after_outage) OVER (PARTITION BY turbine_id ORDER BY event_ts) AS session
    FROM (
        SELECT
            *,
            event_ts
                > lag(event_ts) OVER (PARTITION BY turbine_id ORDER BY event_ts) + INTERVAL 3 HOUR
                AS after_outage
        FROM standardise_readings
    )
)
GROUP BY turbine_id, session
