-- The non-blank export lines, split into unquoted fields and the numbers that those hold.
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,])*)', 1)
    ] AS fields,
    [
        if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf'),
            try_cast(field AS DOUBLE), NULL)
        FOR field IN fields
    ] AS numbers
FROM export_lines
WHERE regexp_matches(line_text, '\S')
