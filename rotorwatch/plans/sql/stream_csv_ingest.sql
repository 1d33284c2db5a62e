-- Each export's rows with and without a usable key.
-- using: raw_rows = export_rows
SELECT
    source_file,
    count(event_ts) FILTER (turbine_id <> '') AS stored_rows,
    count(*) - stored_rows AS quarantined_rows,
    min(event_ts) FILTER (turbine_id <> '') AS first_ts,
    max(event_ts) FILTER (turbine_id <> '') AS last_ts
FROM parsed_rows
GROUP BY source_file
