-- The delays of first copies per event date.
SELECT
    event_date,
    count(*) AS reading_count,
    count(*) FILTER (delay > 24) AS late_24h,
    count(*) FILTER (delay > 48) AS late_48h,
    count(*) FILTER (delay > 168) AS late_168h,
    avg(delay) AS avg_delay_hours,
    max(delay) AS max_delay_hours
FROM (
    SELECT event_ts::DATE AS event_date, epoch(received_at - event_ts) / 3600 AS delay
    FROM first_arrivals
)
GROUP BY ALL
