-- Per municipality: distinct prepared claims, those linked to police rows, and the share.
WITH known AS (SELECT municipality, region, year, month, light, accident_type, collision_type, crash_configuration, pedestrian_involved, road_condition, weather, road_surface, speed_advisory, traffic_control, regexp_replace(traffic_flow, '[^\x00-\x7F]', '', 'g') AS traffic_flow, total_casualty, total_vehicles_involved, TRY_CAST(NULLIF(regexp_extract(speed_zone, '[0-9]+'), '') AS INTEGER) AS speed_limit_km_h FROM police_location WHERE municipality IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND light IS NOT NULL AND accident_type IS NOT NULL AND collision_type IS NOT NULL AND crash_configuration IS NOT NULL AND pedestrian_involved IS NOT NULL AND road_condition IS NOT NULL AND weather IS NOT NULL AND road_surface IS NOT NULL AND speed_advisory IS NOT NULL AND speed_zone IS NOT NULL AND traffic_control IS NOT NULL AND traffic_flow IS NOT NULL AND total_casualty IS NOT NULL AND total_vehicles_involved IS NOT NULL AND NOT contains(municipality, 'UNKNOWN')),
usable AS (SELECT * FROM known WHERE municipality IN (SELECT municipality FROM known GROUP BY municipality HAVING count(speed_limit_km_h) > 0)),
counts AS (SELECT municipality, speed_limit_km_h, count(*) AS n FROM usable GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY n DESC, speed_limit_km_h ASC NULLS LAST) AS r FROM counts),
modes AS (SELECT municipality, speed_limit_km_h AS m FROM ranked WHERE r = 1),
step1 AS (SELECT u.* REPLACE (coalesce(u.speed_limit_km_h, m.m) AS speed_limit_km_h) FROM usable u LEFT JOIN modes m USING (municipality)),
g AS (SELECT speed_limit_km_h AS gm FROM step1 WHERE speed_limit_km_h IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1),
loc AS (SELECT * REPLACE (coalesce(speed_limit_km_h, (SELECT gm FROM g)) AS speed_limit_km_h) FROM step1),
fac AS (SELECT region, year, month, light, accident_type, collision_type, crash_configuration,        pedestrian_involved, road_condition, weather, road_surface, speed_advisory, traffic_control,        regexp_replace(traffic_flow, '[^\x00-\x7F]', '', 'g') AS traffic_flow,        total_casualty, total_vehicles_involved,        TRY_CAST(NULLIF(regexp_extract(speed_zone, '[0-9]+'), '') AS INTEGER) AS speed_limit_km_h,        alcohol_involved, distraction_involved, driving_too_fast, drug_involved, exceeding_speed,        excessive_speed, fell_asleep, impaired_involved, speed_involved, driver_inattentive FROM police_factors WHERE region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND light IS NOT NULL   AND accident_type IS NOT NULL AND collision_type IS NOT NULL AND crash_configuration IS NOT NULL   AND pedestrian_involved IS NOT NULL AND road_condition IS NOT NULL AND weather IS NOT NULL   AND road_surface IS NOT NULL AND speed_advisory IS NOT NULL AND speed_zone IS NOT NULL   AND traffic_control IS NOT NULL AND traffic_flow IS NOT NULL AND total_casualty IS NOT NULL   AND total_vehicles_involved IS NOT NULL AND alcohol_involved IS NOT NULL   AND distraction_involved IS NOT NULL AND driving_too_fast IS NOT NULL AND drug_involved IS NOT NULL   AND exceeding_speed IS NOT NULL AND excessive_speed IS NOT NULL AND fell_asleep IS NOT NULL   AND impaired_involved IS NOT NULL AND speed_involved IS NOT NULL AND driver_inattentive IS NOT NULL ),
link AS (SELECT loc.region, year,month,light,accident_type,collision_type,crash_configuration,pedestrian_involved,road_condition,weather,road_surface,speed_limit_km_h,speed_advisory,traffic_control,traffic_flow,total_casualty,total_vehicles_involved, loc.municipality, fac.alcohol_involved, distraction_involved,driving_too_fast,drug_involved,exceeding_speed,excessive_speed,fell_asleep,impaired_involved,speed_involved,driver_inattentive FROM loc JOIN fac USING (region, year, month, light, accident_type, collision_type, crash_configuration, pedestrian_involved, road_condition, weather, road_surface, speed_limit_km_h, speed_advisory, traffic_control, traffic_flow, total_casualty, total_vehicles_involved)),
ent AS (SELECT DISTINCT region, year, month, accident_type, collision_type, crash_configuration, damage_location, damage_severity, pre_action FROM police_entity WHERE region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND accident_type IS NOT NULL AND collision_type IS NOT NULL AND crash_configuration IS NOT NULL AND damage_location IS NOT NULL AND damage_severity IS NOT NULL AND pre_action IS NOT NULL),
el AS (SELECT DISTINCT link.*, ent.damage_location, ent.damage_severity, ent.pre_action FROM link JOIN ent USING (region, year, month, accident_type, collision_type, crash_configuration)),
cl AS (SELECT date_of_loss_year AS year, lower(crash_severity) AS crash_severity, day_of_week AS day, lower(derived_crash_configuration) AS crash_configuration, intersection_crash AS is_intersection_crash, lower(month_of_year) AS month, CASE WHEN lower(pedestrian_flag) IN ('yes','true','y','1') THEN true WHEN lower(pedestrian_flag) IN ('no','false','n','0') THEN false END AS pedestrian, lower(region) AS region, street_full_name_ifnull AS street, time_category AS time, lower(municipality_name) AS municipality, total_crashes, total_victims AS total_casualty, latitude, cross_street_full_name AS cross_street, longitude
  FROM crash_claims
  WHERE date_of_loss_year IS NOT NULL AND crash_severity IS NOT NULL AND day_of_week IS NOT NULL AND derived_crash_configuration IS NOT NULL AND intersection_crash IS NOT NULL AND month_of_year IS NOT NULL AND pedestrian_flag IS NOT NULL AND region IS NOT NULL AND street_full_name_ifnull IS NOT NULL AND time_category IS NOT NULL AND municipality_name IS NOT NULL AND total_crashes IS NOT NULL AND total_victims IS NOT NULL AND latitude IS NOT NULL AND cross_street_full_name IS NOT NULL AND longitude IS NOT NULL
    AND NOT contains(municipality_name, 'UNKNOWN')),
pol AS (SELECT el.* EXCLUDE (region, month, municipality, crash_configuration, accident_type), lower(region) AS region, lower(month) AS month, lower(municipality) AS municipality, lower(crash_configuration) AS crash_configuration, lower(accident_type) AS crash_severity, CASE WHEN lower(pedestrian_involved) IN ('yes','true','y','1') THEN true WHEN lower(pedestrian_involved) IN ('no','false','n','0') THEN false END AS pedestrian FROM el),
dc AS (SELECT DISTINCT * FROM cl),
pk AS (SELECT municipality, year, month, region, crash_configuration, total_casualty, pedestrian, crash_severity, count(*) AS n FROM pol GROUP BY ALL),
c AS (SELECT dc.municipality, coalesce(pk.n, 0) AS police_matches FROM dc LEFT JOIN pk USING (municipality, year, month, region, crash_configuration, total_casualty, pedestrian, crash_severity))
SELECT municipality, count(*) AS claims, count(*) FILTER (WHERE police_matches > 0) AS linked_claims,
       count(*) FILTER (WHERE police_matches > 0) / count(*) AS linked_share
FROM c GROUP BY municipality
