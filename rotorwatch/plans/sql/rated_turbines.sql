-- The registered turbines whose model has a usable rating.
SELECT turbine_id, site_id, model_code, rated_mw
FROM turbines
JOIN turbine_models USING (model_code)
WHERE isfinite(rated_mw) AND rated_mw > 0
