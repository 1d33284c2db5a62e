-- The part of each summary period that each ticket covers.
SELECT
    s.turbine_id,
    period_start,
    ticket_id,
    ticket_type,
    greatest(make_timestamp(epoch_us(opened_at)), period_start) AS covered_from,
    least(make_timestamp(epoch_us(closed_at)), period_end) AS covered_until
FROM period_summary s
JOIN service_log t ON trim(t.turbine_id, ' ') = s.turbine_id
WHERE covered_from < covered_until
