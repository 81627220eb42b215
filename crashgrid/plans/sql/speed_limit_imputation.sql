-- Speed limits filled with the municipality mode, then the global mode of the result.
WITH known AS (SELECT municipality, year, TRY_CAST(NULLIF(regexp_extract(speed_zone, '[0-9]+'), '') AS INTEGER) AS speed_limit_km_h FROM police_location WHERE municipality IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND light IS NOT NULL AND accident_type IS NOT NULL AND collision_type IS NOT NULL AND crash_configuration IS NOT NULL AND pedestrian_involved IS NOT NULL AND road_condition IS NOT NULL AND weather IS NOT NULL AND road_surface IS NOT NULL AND speed_advisory IS NOT NULL AND speed_zone IS NOT NULL AND traffic_control IS NOT NULL AND traffic_flow IS NOT NULL AND total_casualty IS NOT NULL AND total_vehicles_involved IS NOT NULL AND NOT contains(municipality, 'UNKNOWN')), usable AS (SELECT * FROM known WHERE municipality IN (SELECT municipality FROM known GROUP BY municipality HAVING count(speed_limit_km_h) > 0)),
counts AS (SELECT municipality, speed_limit_km_h, count(*) AS n FROM usable GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY n DESC, speed_limit_km_h ASC NULLS LAST) AS r FROM counts),
modes AS (SELECT municipality, speed_limit_km_h AS m FROM ranked WHERE r = 1),
step1 AS (SELECT u.municipality, u.year, u.speed_limit_km_h AS before, coalesce(u.speed_limit_km_h, m.m) AS s1
          FROM usable u LEFT JOIN modes m USING (municipality)),
g AS (SELECT s1 AS gm FROM step1 WHERE s1 IS NOT NULL GROUP BY s1 ORDER BY count(*) DESC, s1 ASC LIMIT 1)
SELECT municipality, year, before AS speed_limit_before, coalesce(s1, (SELECT gm FROM g)) AS speed_limit_km_h FROM step1
