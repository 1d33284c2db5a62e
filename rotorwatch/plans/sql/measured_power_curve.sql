-- Means and exact quantiles of power per model and speed bin.
SELECT
    * EXCLUDE (sorted),
    sorted[(reading_count + 9) // 10] AS p10_power_mw,
    sorted[(reading_count + 1) // 2] AS median_power_mw,
    sorted[(9 * reading_count + 9) // 10] AS p90_power_mw
FROM (
    SELECT
        model_code,
        bin_start,
        count(*) AS reading_count,
        count(DISTINCT turbine_id) AS turbine_count,
        avg(wind_speed) AS avg_speed,
        avg(power_output_mw) AS avg_power_mw,
        list_sort(list(power_output_mw)) AS sorted
    FROM binned_readings
    GROUP BY ALL
)
