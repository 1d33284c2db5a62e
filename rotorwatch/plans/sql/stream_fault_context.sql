-- Each fault with the first arrivals of the six hours before it.
SELECT
    ticket_id, r.turbine_id, event_ts, wind_speed, wind_direction, power_output_mw,
    make_timestamp(epoch_us(t.opened_at)) AS opened_at
FROM first_arrivals r
JOIN service_log t ON trim(t.turbine_id, ' ') = r.turbine_id
WHERE ticket_type = 'fault' AND epoch_us(t.opened_at) - epoch_us(event_ts) BETWEEN 1 AND 6 * 3600e6
