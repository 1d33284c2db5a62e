-- The outcomes of each file's rows.
SELECT
    source_file,
    count(*) AS rows_read,
    count(*) FILTER (reason = 'bad_time') AS bad_time_rows,
    count(*) FILTER (reason = 'blank_id') AS blank_id_rows,
    count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
    count(*) FILTER (reason = 'bad_power') AS bad_power_rows,
    count(*) FILTER (reason = 'no_wind') AS no_wind_rows,
    count(*) FILTER (reason IS NULL) AS kept_rows,
    count(*) FILTER (reason IS NULL AND NOT speed_ok) AS speed_filled,
    count(*) FILTER (reason IS NULL AND NOT direction_ok) AS direction_filled
FROM row_outcomes
GROUP BY ALL
