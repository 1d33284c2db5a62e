-- The wind medians of the history.
-- using: raw_rows = history_rows
SELECT * FROM exact_wind_medians
