-- The verdict on each export's header.
SELECT
    file_name,
    CASE
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN names[1:5] <> required THEN 'reordered'
        WHEN len(names) > 5 THEN 'extra_columns'
        ELSE 'ok'
    END AS verdict,
    coalesce(array_to_string(missing, ','), '') AS missing_names,
    (SELECT count(*) FROM export_fields f WHERE f.file_name = h.file_name AND NOT is_header)
        AS data_lines
FROM export_headers h
