-- Each turbine's hourly wind speed against that of its peers, who are averaged one by one.
WITH speeds AS (
    SELECT turbine_id, site_id, date_trunc('hour', event_ts) AS hour_start, avg(wind_speed) AS speed
    FROM cleaned_rows
    JOIN turbines USING (turbine_id)
    WHERE speed_ok
    GROUP BY ALL
), compared AS (
    SELECT own.turbine_id, own.speed AS own_speed, avg(peer.speed) AS peer_speed
    FROM speeds own
    JOIN speeds peer USING (site_id, hour_start)
    WHERE peer.turbine_id <> own.turbine_id
    GROUP BY own.turbine_id, hour_start, own.speed
    HAVING count(*) >= 2
)
SELECT
    turbine_id,
    count(*) AS compared_hours,
    sum(own_speed) / nullif(sum(peer_speed), 0) AS speed_ratio,
    avg(own_speed - peer_speed) AS mean_difference,
    stddev_samp(own_speed - peer_speed) AS difference_stddev
FROM compared
GROUP BY turbine_id
