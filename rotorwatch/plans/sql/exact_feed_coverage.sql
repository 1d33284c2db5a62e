-- The distinct counts that the coverage digests estimate.
SELECT
    coalesce(event_date::VARCHAR, 'all') AS scope,
    count(*) AS row_count,
    count(DISTINCT turbine_id) AS turbine_count,
    count(DISTINCT (turbine_id, event_ts)) AS reading_count
FROM keyed_rows
GROUP BY ROLLUP (event_date)
