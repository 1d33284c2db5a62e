-- Mean power against the mean of the interpolated data sheet.
WITH points AS (
    SELECT model_code, wind_speed AS speed, max(power_mw) AS mw
    FROM (SELECT model_code, unnest(power_curve, recursive := true) FROM turbine_models)
    WHERE isfinite(wind_speed) AND isfinite(power_mw)
    GROUP BY model_code, wind_speed
    QUALIFY count(*) OVER (PARTITION BY model_code) >= 2
)
SELECT
    turbine_id,
    event_date,
    count(*) AS reading_count,
    avg(power_output_mw) AS avg_power_mw,
    avg(CASE
        WHEN a.speed = b.speed THEN a.mw
        WHEN a.speed < b.speed
            THEN a.mw + (b.mw - a.mw) * (wind_speed - a.speed) / (b.speed - a.speed)
        ELSE 0
    END) AS avg_warranted_mw,
    avg_power_mw / nullif(avg_warranted_mw, 0) AS delivered_ratio
FROM binned_readings r
ASOF LEFT JOIN points a ON a.model_code = r.model_code AND wind_speed >= a.speed
ASOF LEFT JOIN points b ON b.model_code = r.model_code AND wind_speed <= b.speed
WHERE coalesce(a.speed, b.speed) IS NOT NULL
GROUP BY turbine_id, event_date
