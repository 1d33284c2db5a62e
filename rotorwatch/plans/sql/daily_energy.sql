-- Power times the time for which it holds, per date.
SELECT
    turbine_id,
    day::DATE AS event_date,
    sum(held) AS covered_hours,
    sum(held * power_output_mw) AS energy_mwh,
    energy_mwh / covered_hours AS weighted_power_mw
FROM (
    SELECT
        *,
        epoch(least(held_until, day + INTERVAL 1 DAY) - greatest(event_ts, day)) / 3600 AS held
    FROM (
        SELECT *, (event_date + unnest([0, 1]))::TIMESTAMP AS day
        FROM (
            SELECT
                *,
                least(lead(event_ts) OVER (PARTITION BY turbine_id ORDER BY event_ts),
                    event_ts + INTERVAL 1 HOUR)
                    AS held_until
            FROM cleaned_rows
        )
    )
)
WHERE held > 0
GROUP BY turbine_id, day
