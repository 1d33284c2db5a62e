-- Counts and statistics of each measure per day of arrival.
SELECT
    received_at::DATE AS received_date,
    measure,
    count(*) FILTER (reading IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(reading)) AS non_finite_count,
    count(*) FILTER (isfinite(reading) AND NOT ok) AS out_of_range_count,
    count(*) FILTER (ok) AS valid_count,
    min(reading) FILTER (ok) AS valid_min,
    max(reading) FILTER (ok) AS valid_max,
    avg(reading) FILTER (ok) AS valid_mean,
    stddev_samp(reading) FILTER (ok) AS valid_stddev
FROM (
    SELECT
        received_at,
        unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure,
        unnest([wind_speed, wind_direction, power_output_mw]) AS reading,
        unnest([speed_ok, direction_ok, power_ok]) AS ok
    FROM parsed_rows
)
GROUP BY ALL
