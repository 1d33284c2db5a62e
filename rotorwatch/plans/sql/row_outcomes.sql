-- Every raw row with the reason for which it is rejected, or null.
SELECT
    *,
    CASE
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN coalesce(turbine_id, '') = '' THEN 'blank_id'
        WHEN copy_place > 1 THEN 'duplicate'
        WHEN NOT power_ok THEN 'bad_power'
        WHEN turbine_id NOT IN (SELECT turbine_id FROM cleaned_rows) THEN 'no_wind'
    END AS reason
FROM (
    SELECT * FROM keyed_rows
    UNION ALL BY NAME
    SELECT * FROM parsed_rows WHERE event_ts IS NULL OR coalesce(turbine_id, '') = ''
)
