-- What each correction does to the standardised readings.
SELECT
    correction_id, c.turbine_id, c.event_ts, change_type, deliveries,
    CASE
        WHEN NOT applies THEN 'ignored'
        WHEN row_number() OVER (
            PARTITION BY applies, trim(c.turbine_id, ' '), c.event_ts
            ORDER BY issued_at DESC, correction_id DESC
        ) > 1 THEN 'superseded'
        WHEN change_type = 'upsert' THEN if(r.event_ts IS NULL, 'inserted', 'updated')
        ELSE if(r.event_ts IS NULL, 'nothing_to_delete', 'deleted')
    END AS outcome
FROM (
    SELECT
        correction_id, turbine_id, change_type, issued_at,
        make_timestamp(epoch_us(event_ts)) AS event_ts,
        (trim(turbine_id, ' ') <> '' AND event_ts IS NOT NULL
            AND change_type IN ('upsert', 'delete'))
            IS TRUE AS applies,
        count(*) AS deliveries
    FROM reading_corrections
    GROUP BY ALL
) c
LEFT JOIN standardise_readings r
    ON r.turbine_id = trim(c.turbine_id, ' ') AND r.event_ts = c.event_ts
