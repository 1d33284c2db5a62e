-- The ordered pairs of turbines within a kilometre of each other on one site.
SELECT
    a.turbine_id AS turbine_a,
    b.turbine_id AS turbine_b,
    sqrt((a.east_m::DOUBLE - b.east_m) ** 2 + (a.north_m::DOUBLE - b.north_m) ** 2) AS distance_m
FROM turbines a
JOIN turbines b USING (site_id)
WHERE turbine_a <> turbine_b AND distance_m <= 1000
