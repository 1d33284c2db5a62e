-- The cleaned readings of the CSV exports, filled with exact medians.
-- using: raw_rows = export_rows
SELECT
    turbine_id,
    f.wind_speed,
    f.wind_direction,
    f.power_output_mw,
    source_file,
    event_ts,
    f.event_date
FROM exactly_filled_readings f
JOIN cleaned_rows USING (turbine_id, event_ts)
