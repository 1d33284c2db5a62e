-- The column names in each export's header.
SELECT
    file_name,
    coalesce([lower(trim(ltrim(coalesce(field, ''), chr(65279)), ' "')) FOR field IN fields], [])
        AS names,
    ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'] AS required,
    list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS missing
FROM (SELECT DISTINCT file_name FROM export_lines)
LEFT JOIN (SELECT * FROM export_fields WHERE is_header) USING (file_name)
