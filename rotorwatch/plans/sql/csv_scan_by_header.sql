-- The data lines of the exports with complete headers, read by name.
SELECT
    fields[list_position(names, 'timestamp')] AS "timestamp",
    fields[list_position(names, 'turbine_id')] AS turbine_id,
    numbers[list_position(names, 'wind_speed')] AS wind_speed,
    numbers[list_position(names, 'wind_direction')] AS wind_direction,
    numbers[list_position(names, 'power_output')] AS power_output_mw,
    file_name AS source_file
FROM export_fields
JOIN export_headers USING (file_name)
WHERE NOT is_header AND len(missing) = 0
