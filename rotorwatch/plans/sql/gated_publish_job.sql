-- Each date's shares and verdict, and where its rows end up.
WITH produced AS (
    SELECT
        event_date,
        count(*) AS readings,
        sum(o.power_output_mw) / nullif(sum(c.power_output_mw), 0) AS impossible
    FROM cleaned_rows c
    LEFT JOIN over_rated_readings o USING (turbine_id, event_ts)
    GROUP BY event_date
), covered AS (
    SELECT event_date, avg(completeness) AS present FROM daily_completeness GROUP BY event_date
), repeated AS (
    SELECT event_ts::DATE AS event_date, avg((copy_place > 1)::INTEGER) AS duplicate_share
    FROM keyed_rows
    GROUP BY ALL
), flagged AS (
    SELECT period_date AS event_date, count(*) FILTER (is_anomaly) AS flags
    FROM fleet_anomaly_flags
    GROUP BY ALL
)
SELECT
    event_date,
    1 - coalesce(present, 0) AS missing_share,
    duplicate_share,
    coalesce(impossible, 0) AS impossible_share,
    CASE
        WHEN round(missing_share, 9) > 0.2 THEN 'missing_data'
        WHEN round(duplicate_share, 9) > 0.1 THEN 'duplicate_keys'
        WHEN round(impossible_share, 9) > 0.05 THEN 'impossible_power'
        ELSE 'published'
    END AS verdict,
    if(verdict = 'published', readings, 0) AS published_readings,
    if(verdict = 'published', flags, 0) AS published_flags,
    readings - published_readings AS held_readings
FROM produced
JOIN repeated USING (event_date)
JOIN flagged USING (event_date)
LEFT JOIN covered USING (event_date)
