-- The covered hours of each turbine in service, on each date with readings.
SELECT
    t.turbine_id,
    d.event_date,
    count(event_ts) AS reading_count,
    count(DISTINCT hour(event_ts))::INTEGER AS hours_covered,
    hours_covered / 24 AS completeness,
    reading_count = 0 AS is_silent
FROM turbines t
JOIN (SELECT DISTINCT event_date FROM cleaned_rows) d
    ON d.event_date
        BETWEEN coalesce(commissioned_on, '-infinity') AND coalesce(retired_on, 'infinity')
LEFT JOIN cleaned_rows c ON c.turbine_id = t.turbine_id AND c.event_date = d.event_date
GROUP BY t.turbine_id, d.event_date
