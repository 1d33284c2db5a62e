-- What each date of the delivered rows holds, however it is cut into files.
SELECT
    event_date,
    count(*) AS row_count,
    count(DISTINCT turbine_id) AS turbine_count,
    count(DISTINCT received_at::DATE) AS delivery_days,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM keyed_rows
GROUP BY ALL
