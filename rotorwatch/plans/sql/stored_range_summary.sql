-- Each turbine's activity in one week.
SELECT
    turbine_id,
    count(*) AS reading_count,
    count(DISTINCT event_date) AS active_days,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts,
    avg(power_output_mw) AS avg_power_mw,
    max(power_output_mw) AS max_power_mw
FROM cleaned_rows
WHERE event_date BETWEEN '2025-10-13' AND '2025-10-19'
GROUP BY ALL
