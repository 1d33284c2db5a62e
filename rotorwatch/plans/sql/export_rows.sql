-- The data lines of the exports, read by position.
SELECT
    fields[1] AS "timestamp",
    fields[2] AS turbine_id,
    numbers[3] AS wind_speed,
    numbers[4] AS wind_direction,
    numbers[5] AS power_output_mw,
    file_name AS source_file
FROM export_fields
WHERE NOT is_header
