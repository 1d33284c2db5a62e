-- The corrected readings that cleaning keeps.
SELECT *
FROM apply_corrections
WHERE isfinite(power_output_mw) AND power_output_mw >= 0
QUALIFY bool_or(wind_speed BETWEEN 0 AND 75) OVER (PARTITION BY turbine_id)
    AND bool_or(wind_direction >= 0 AND wind_direction < 360) OVER (PARTITION BY turbine_id)
