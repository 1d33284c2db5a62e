-- Each turbine's mean angle to its peers, who are summed one by one.
WITH vectors AS (
    SELECT
        turbine_id,
        site_id,
        date_trunc('hour', event_ts) AS hour_start,
        avg(sin(radians(wind_direction))) AS east,
        avg(cos(radians(wind_direction))) AS north
    FROM cleaned_rows
    JOIN turbines USING (turbine_id)
    WHERE direction_ok
    GROUP BY ALL
), offsets AS (
    SELECT
        own.turbine_id,
        site_id,
        atan2(own.east, own.north) - atan2(sum(peer.east), sum(peer.north)) AS angle
    FROM vectors own
    JOIN vectors peer USING (site_id, hour_start)
    WHERE peer.turbine_id <> own.turbine_id AND own.east ** 2 + own.north ** 2 >= 1e-12
    GROUP BY own.turbine_id, site_id, hour_start, own.east, own.north
    HAVING count(*) >= 2 AND sum(peer.east) ** 2 + sum(peer.north) ** 2 >= 1e-12
)
SELECT
    turbine_id,
    site_id,
    count(*) AS compared_hours,
    degrees(atan2(avg(sin(angle)), avg(cos(angle)))) AS offset_degrees,
    sqrt(avg(sin(angle)) ** 2 + avg(cos(angle)) ** 2) AS consistency
FROM offsets
GROUP BY ALL
