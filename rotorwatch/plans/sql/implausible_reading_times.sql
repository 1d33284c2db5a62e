-- The readings with an impossible time, per turbine and problem.
SELECT
    turbine_id,
    CASE
        WHEN event_ts > received_at THEN 'after_arrival'
        WHEN event_ts < received_at - INTERVAL 90 DAY THEN 'long_before_arrival'
        WHEN event_date < commissioned_on OR event_date > retired_on THEN 'out_of_service'
    END AS problem,
    count(*) AS reading_count,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM first_arrivals
LEFT JOIN turbines USING (turbine_id)
WHERE problem IS NOT NULL
GROUP BY ALL
