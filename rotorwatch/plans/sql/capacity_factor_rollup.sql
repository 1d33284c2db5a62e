-- Energy against rated power at four levels.
SELECT
    CASE grouping(site_id, model_code)
        WHEN 0 THEN 'site_model' WHEN 1 THEN 'site' WHEN 2 THEN 'model' ELSE 'fleet'
    END AS grain,
    site_id,
    model_code,
    count(DISTINCT turbine_id) AS turbine_count,
    sum(energy_mwh) AS energy_mwh,
    sum(rated_mw * covered_hours) AS possible_mwh,
    sum(energy_mwh) / sum(rated_mw * covered_hours) AS capacity_factor
FROM daily_energy
JOIN rated_turbines USING (turbine_id)
GROUP BY CUBE (site_id, model_code)
HAVING count(*) > 0
