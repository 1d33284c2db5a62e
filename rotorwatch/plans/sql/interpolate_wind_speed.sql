-- Each unmeasured speed between its nearest measured ones.
SELECT
    gap.turbine_id,
    gap.event_ts,
    a.event_ts AS before_ts,
    b.event_ts AS after_ts,
    CASE WHEN after_ts <= before_ts + INTERVAL 6 HOUR THEN
        (a.wind_speed * epoch(after_ts - gap.event_ts)
            + b.wind_speed * epoch(gap.event_ts - before_ts))
        / epoch(after_ts - before_ts)
    END AS wind_speed
FROM (SELECT * FROM cleaned_rows WHERE NOT speed_ok) gap
ASOF LEFT JOIN (SELECT * FROM cleaned_rows WHERE speed_ok) a
    ON a.turbine_id = gap.turbine_id AND gap.event_ts > a.event_ts
ASOF LEFT JOIN (SELECT * FROM cleaned_rows WHERE speed_ok) b
    ON b.turbine_id = gap.turbine_id AND gap.event_ts < b.event_ts
