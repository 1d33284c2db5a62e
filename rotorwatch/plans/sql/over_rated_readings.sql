-- The readings far above rated power.
SELECT
    turbine_id, event_ts, model_code, power_output_mw, rated_mw,
    power_output_mw / rated_mw AS load_ratio
FROM cleaned_rows
JOIN rated_turbines USING (turbine_id)
WHERE load_ratio > 1.1
