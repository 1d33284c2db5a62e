-- The turbine-days on which most power values make sense only as kW.
SELECT
    turbine_id,
    event_date,
    count(*) FILTER (power_output_mw > 0) AS producing_readings,
    count(*) FILTER (is_suspect) AS suspect_readings,
    avg(power_output_mw) AS reported_avg,
    avg(power_output_mw / if(is_suspect, 1000, 1)) AS corrected_avg_mw
FROM (
    SELECT *, power_output_mw > 1.1 * rated_mw AND power_output_mw <= 1100 * rated_mw AS is_suspect
    FROM cleaned_rows
    JOIN rated_turbines USING (turbine_id)
)
GROUP BY turbine_id, event_date
HAVING suspect_readings >= 3 AND suspect_readings > producing_readings / 2
