-- Each model's reported days and fault tickets, as one list of events.
SELECT
    model_code,
    count(DISTINCT turbine_id) AS turbine_count,
    count(period_start) AS reported_days,
    count(ticket_id) AS fault_count,
    count(period_start) / nullif(count(ticket_id), 0) AS days_between_faults,
    avg(hours_open) FILTER (hours_open > 0) AS mean_repair_hours
FROM (
    SELECT turbine_id, period_start FROM period_summary
    UNION ALL BY NAME
    SELECT
        trim(turbine_id, ' ') AS turbine_id,
        ticket_id,
        (epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9 AS hours_open
    FROM service_log
    WHERE ticket_type = 'fault'
)
JOIN turbines USING (turbine_id)
WHERE model_code IS NOT NULL
GROUP BY model_code
