-- Each episode with all that it reaches through links.
WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY episode_start, turbine_id) AS id
    FROM idle_in_wind_episodes
), links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM neighbours
    JOIN episodes a ON a.turbine_id = turbine_a
    JOIN episodes b ON b.turbine_id = turbine_b
    WHERE a.episode_start <= b.episode_end AND b.episode_start <= a.episode_end
), reach(origin, reached) AS (
    SELECT id, id FROM episodes
    UNION
    SELECT origin, target FROM reach JOIN links ON source = reached
)
SELECT
    own.turbine_id,
    own.episode_start,
    arg_min(other.turbine_id, other.id) AS lead_turbine_id,
    min(other.episode_start) AS incident_start,
    max(other.episode_end) AS incident_end,
    count(DISTINCT other.turbine_id) AS turbine_count
FROM reach
JOIN episodes own ON own.id = origin
JOIN episodes other ON other.id = reached
GROUP BY ALL
