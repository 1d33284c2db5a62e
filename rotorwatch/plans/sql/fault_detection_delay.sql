-- Each fault with the end of the first day that it covers with a low flag.
SELECT
    ticket_id,
    trim(turbine_id, ' ') AS turbine_id,
    make_timestamp(epoch_us(t.opened_at)) AS opened_at,
    detected_at,
    (epoch_us(detected_at) - epoch_us(t.opened_at)) / 3600e6 AS delay_hours,
    EXISTS (
        SELECT 1 FROM fleet_anomaly_flags f
        WHERE f.turbine_id = trim(t.turbine_id, ' ')
            AND f.period_end = date_trunc('day', make_timestamp(epoch_us(t.opened_at)))
            AND f.z_score < -2
    ) AS already_flagged
FROM service_log t
LEFT JOIN (
    SELECT ticket_id, min(period_end) AS detected_at
    FROM ticket_cover
    JOIN fleet_anomaly_flags USING (turbine_id, period_start)
    WHERE z_score < -2
    GROUP BY ALL
) USING (ticket_id)
WHERE ticket_type = 'fault'
