-- The first copy of each reading to arrive.
SELECT *
FROM keyed_rows
QUALIFY row_number() OVER (PARTITION BY turbine_id, event_ts ORDER BY received_at, copy_place) = 1
