-- The site-days with too many missing hours or repeated keys.
SELECT *, affected / total AS affected_share
FROM (
    SELECT
        site_id, event_date, 'missing_data' AS alert,
        sum(24 - hours_covered)::BIGINT AS affected, 24 * count(*) AS total
    FROM daily_completeness
    JOIN turbines USING (turbine_id)
    GROUP BY ALL
    UNION ALL
    SELECT site_id, event_date, 'duplicate_keys', count(*) FILTER (copy_place > 1), count(*)
    FROM keyed_rows
    JOIN turbines USING (turbine_id)
    GROUP BY ALL
)
WHERE site_id IS NOT NULL AND affected * if(alert = 'missing_data', 10, 20) > total
