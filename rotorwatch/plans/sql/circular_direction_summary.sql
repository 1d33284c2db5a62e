-- The mean unit vector of each turbine-day's directions.
SELECT
    turbine_id,
    event_date,
    reading_count,
    if(radius >= 1e-6, round((degrees(atan2(east, north)) + 360) % 360, 8) % 360, NULL)
        AS mean_direction,
    if(radius >= 1e-6, radius, 0) AS steadiness
FROM (
    SELECT
        turbine_id,
        event_date,
        count(*) AS reading_count,
        avg(sin(radians(wind_direction))) AS east,
        avg(cos(radians(wind_direction))) AS north,
        sqrt(east * east + north * north) AS radius
    FROM cleaned_rows
    WHERE direction_ok
    GROUP BY turbine_id, event_date
)
