-- Each unmeasured speed with the hourly means of the other turbines on its site.
SELECT r.turbine_id, event_ts, count(peer.speed) AS peer_count, avg(peer.speed) AS wind_speed
FROM keyed_rows r
LEFT JOIN turbines t USING (turbine_id)
LEFT JOIN (
    SELECT turbine_id, site_id, date_trunc('hour', event_ts) AS hour_start, avg(wind_speed) AS speed
    FROM keyed_rows
    JOIN turbines USING (turbine_id)
    WHERE copy_place = 1 AND speed_ok
    GROUP BY ALL
) peer
    ON peer.site_id = t.site_id
    AND peer.hour_start = date_trunc('hour', event_ts)
    AND peer.turbine_id <> r.turbine_id
WHERE copy_place = 1 AND power_ok AND NOT speed_ok
GROUP BY ALL
