-- The exports whose lines equal those of an earlier name.
SELECT
    file_name,
    min(file_name) OVER (PARTITION BY content) AS original_file,
    len(content) AS line_count
FROM (SELECT file_name, list(line_text ORDER BY line_no) AS content FROM export_lines GROUP BY ALL)
QUALIFY file_name <> original_file
