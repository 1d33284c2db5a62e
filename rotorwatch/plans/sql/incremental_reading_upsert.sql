-- The standardised readings with the arrival of their first copy.
SELECT r.*, received_at AS first_received
FROM standardise_readings r
JOIN first_arrivals USING (turbine_id, event_ts)
