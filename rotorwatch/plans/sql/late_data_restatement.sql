-- The differences that late rows make.
SELECT
    turbine_id,
    period_start,
    CASE
        WHEN was.reading_count IS NULL THEN 'added'
        WHEN now.reading_count IS NULL THEN 'removed'
        WHEN was.is_anomaly <> now.is_anomaly THEN 'flag_changed'
        WHEN was.reading_count <> now.reading_count THEN 'count_changed'
    END AS change_kind,
    was.reading_count AS old_reading_count,
    now.reading_count AS new_reading_count,
    was.z_score AS old_z_score,
    now.z_score AS new_z_score,
    was.is_anomaly AS old_is_anomaly,
    now.is_anomaly AS new_is_anomaly
FROM punctual_scores was
FULL JOIN fleet_anomaly_flags now USING (turbine_id, period_start)
WHERE change_kind IS NOT NULL
