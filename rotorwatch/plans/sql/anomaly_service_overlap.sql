-- Each flagged day with its tickets. Covered time is summed between the edges of tickets.
WITH edges AS (
    SELECT DISTINCT turbine_id, period_start, unnest([covered_from, covered_until]) AS edge
    FROM ticket_cover
), stretches AS (
    SELECT
        *,
        epoch(lead(edge) OVER (PARTITION BY turbine_id, period_start ORDER BY edge) - edge)
            AS seconds
    FROM edges
), covered AS (
    SELECT turbine_id, period_start, sum(seconds) / 3600 AS hours
    FROM stretches s
    SEMI JOIN ticket_cover c
        ON c.turbine_id = s.turbine_id AND c.period_start = s.period_start
        AND covered_from <= edge AND edge < covered_until
    GROUP BY ALL
)
SELECT
    turbine_id, period_start, z_score,
    count(covered_from) AS ticket_count,
    coalesce(max(hours), 0) AS covered_hours,
    ticket_count = 0 AS is_unexplained
FROM fleet_anomaly_flags
LEFT JOIN ticket_cover USING (turbine_id, period_start)
LEFT JOIN covered USING (turbine_id, period_start)
WHERE is_anomaly
GROUP BY turbine_id, period_start, z_score
