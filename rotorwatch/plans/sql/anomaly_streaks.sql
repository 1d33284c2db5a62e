-- The runs of adjoining flagged days on one side.
SELECT
    turbine_id,
    min(period_start) AS streak_start,
    max(period_end) AS streak_end,
    side,
    count(*) AS period_count,
    arg_max(z_score, abs(z_score)) AS peak_z
FROM (
    SELECT
        *,
        if(z_score < 0, 'low', 'high') AS side,
        period_date
            - (row_number() OVER (PARTITION BY turbine_id, side ORDER BY period_date))::INTEGER
            AS streak
    FROM fleet_anomaly_flags
    WHERE is_anomaly
)
GROUP BY turbine_id, side, streak
