-- Each turbine-hour's actual and typical energy, held against every ticket of the turbine.
WITH hours AS (
    SELECT
        turbine_id,
        date_trunc('hour', event_ts) AS hour_start,
        avg(power_output_mw) FILTER (load_ratio IS NULL) AS produced,
        avg(median_power_mw) FILTER (load_ratio IS NULL) AS expected,
        count(load_ratio) AS impossible
    FROM binned_readings
    JOIN measured_power_curve USING (model_code, bin_start)
    LEFT JOIN (SELECT turbine_id, event_ts, load_ratio FROM over_rated_readings)
        USING (turbine_id, event_ts)
    GROUP BY ALL
), blamed AS (
    SELECT
        h.*,
        CASE
            WHEN bool_or(ticket_type = 'fault') THEN 'fault'
            WHEN bool_or(ticket_type = 'planned') THEN 'planned'
            WHEN bool_or(ticket_type = 'curtailment') THEN 'curtailment'
            ELSE 'no_ticket'
        END AS cause
    FROM hours h
    LEFT JOIN service_log t
        ON trim(t.turbine_id, ' ') = h.turbine_id
        AND greatest(epoch_us(opened_at), epoch_us(hour_start))
            < least(epoch_us(closed_at), epoch_us(hour_start + INTERVAL 1 HOUR))
    GROUP BY ALL
)
SELECT
    turbine_id,
    cause,
    count(produced) AS hour_count,
    count(*) FILTER (impossible > 0) AS impossible_hours,
    coalesce(sum(produced), 0) AS produced_mwh,
    coalesce(sum(expected), 0) AS expected_mwh,
    expected_mwh - produced_mwh AS lost_mwh
FROM blamed
GROUP BY turbine_id, cause
