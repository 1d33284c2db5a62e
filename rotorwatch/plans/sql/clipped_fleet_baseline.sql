-- The members of each pass's baseline, until a pass removes none.
WITH RECURSIVE members(turbine_id, period_start, mw, pass) AS (
    SELECT turbine_id, period_start, avg_power_mw, 1 FROM period_summary
    UNION ALL
    SELECT turbine_id, period_start, mw, pass + 1
    FROM (
        SELECT
            *,
            stddev_samp(mw) OVER fleet >= 1e-9
                AND abs(mw - avg(mw) OVER fleet) > 3 * stddev_samp(mw) OVER fleet
                AS removed
        FROM members
        WINDOW fleet AS (PARTITION BY period_start)
    )
    QUALIFY NOT removed AND bool_or(removed) OVER (PARTITION BY period_start)
), stable AS (
    SELECT
        period_start,
        pass AS last_pass,
        avg(mw) AS baseline_avg_mw,
        stddev_samp(mw) AS baseline_stddev_mw
    FROM members
    GROUP BY period_start, pass
    QUALIFY pass = max(pass) OVER (PARTITION BY period_start)
)
SELECT
    turbine_id,
    period_start,
    mw AS avg_power_mw,
    nullif(pass, last_pass) AS removed_in_round,
    baseline_avg_mw,
    baseline_stddev_mw,
    if(baseline_stddev_mw >= 1e-9, (mw - baseline_avg_mw) / baseline_stddev_mw, 0) AS z_score,
    pass < last_pass OR abs(z_score) > 2 AS is_anomaly
FROM members
JOIN stable USING (period_start)
QUALIFY pass = max(pass) OVER (PARTITION BY turbine_id, period_start)
