-- The cleaned readings with a measured speed and a model, by speed bin.
SELECT c.*, model_code, floor(wind_speed * 2) / 2 AS bin_start
FROM cleaned_rows c
JOIN turbines USING (turbine_id)
WHERE speed_ok AND model_code IS NOT NULL
