-- The readings far from their preceding 24 hours.
SELECT
    turbine_id, event_ts, power_output_mw,
    count(*) OVER past AS history_count,
    avg(power_output_mw) OVER past AS history_avg_mw,
    stddev_samp(power_output_mw) OVER past AS history_stddev_mw,
    (power_output_mw - history_avg_mw) / history_stddev_mw AS z_score
FROM cleaned_rows
WINDOW past AS (
    PARTITION BY turbine_id ORDER BY event_ts
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_count >= 12 AND history_stddev_mw >= 0.001 AND round(abs(z_score), 6) > 3
