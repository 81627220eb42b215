-- Known location rows of municipalities with at least one parsed speed limit.
WITH known AS (SELECT municipality, year, TRY_CAST(NULLIF(regexp_extract(speed_zone, '[0-9]+'), '') AS INTEGER) AS speed_limit_km_h FROM police_location WHERE municipality IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND light IS NOT NULL AND accident_type IS NOT NULL AND collision_type IS NOT NULL AND crash_configuration IS NOT NULL AND pedestrian_involved IS NOT NULL AND road_condition IS NOT NULL AND weather IS NOT NULL AND road_surface IS NOT NULL AND speed_advisory IS NOT NULL AND speed_zone IS NOT NULL AND traffic_control IS NOT NULL AND traffic_flow IS NOT NULL AND total_casualty IS NOT NULL AND total_vehicles_involved IS NOT NULL AND NOT contains(municipality, 'UNKNOWN')), usable AS (SELECT * FROM known WHERE municipality IN (SELECT municipality FROM known GROUP BY municipality HAVING count(speed_limit_km_h) > 0))
SELECT municipality, speed_limit_km_h, year FROM usable
