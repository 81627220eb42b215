-- Crash facts profiled per map cell and time of day.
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
pairs AS (SELECT cl.*, pol.weather, pol.road_condition, pol.road_surface, pol.speed_limit_km_h, pol.total_vehicles_involved,
                 pol.distraction_involved, pol.drug_involved, pol.impaired_involved, pol.speed_involved, pol.damage_severity
          FROM cl JOIN pol USING (municipality, year, month, region, crash_configuration, total_casualty, pedestrian, crash_severity)),
f AS (SELECT latitude, longitude, year, month, lower(day) AS day, municipality, region, total_casualty,
             CASE WHEN CASE WHEN lower(is_intersection_crash) IN ('yes','true','y','1') THEN true WHEN lower(is_intersection_crash) IN ('no','false','n','0') THEN false END THEN 1 ELSE 0 END AS is_intersection_crash,
             lower(street) AS street, total_crashes, lower(cross_street) AS cross_street,
             lower(weather) AS weather, lower(road_condition) AS road_condition, lower(road_surface) AS road_surface,
             speed_limit_km_h, CASE WHEN pedestrian THEN 1 ELSE 0 END AS pedestrian_involved, total_vehicles_involved,
             CASE WHEN distraction_involved = 'Yes' THEN 1 ELSE 0 END AS distraction_involved,
             CASE WHEN drug_involved = 'Yes' THEN 1 ELSE 0 END AS drug_involved,
             CASE WHEN impaired_involved = 'Yes' THEN 1 ELSE 0 END AS impaired_involved,
             CASE WHEN lower(speed_involved) = 'yes' THEN 1 ELSE 0 END AS speed_involved,
             CASE WHEN CASE lower(day) WHEN 'monday' THEN 0 WHEN 'tuesday' THEN 1 WHEN 'wednesday' THEN 2 WHEN 'thursday' THEN 3 WHEN 'friday' THEN 4 WHEN 'saturday' THEN 5 WHEN 'sunday' THEN 6 END IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
             CASE time WHEN '00:00-02:59' THEN 'night' WHEN '03:00-05:59' THEN 'night' WHEN '06:00-08:59' THEN 'morning' WHEN '09:00-11:59' THEN 'morning' WHEN '12:00-14:59' THEN 'afternoon' WHEN '15:00-17:59' THEN 'afternoon' WHEN '18:00-20:59' THEN 'evening' WHEN '21:00-23:59' THEN 'evening' END AS time_period,
             CASE WHEN time IN ('06:00-08:59', '15:00-17:59') THEN 1 ELSE 0 END AS is_rush_hour,
             CASE WHEN (CASE lower(month) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IN (3, 4, 5) THEN 'spring' WHEN (CASE lower(month) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IN (6, 7, 8) THEN 'summer' WHEN (CASE lower(month) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IN (9, 10, 11) THEN 'autumn' WHEN (CASE lower(month) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IN (12, 1, 2) THEN 'winter' END AS season,
             CASE WHEN coalesce(total_casualty >= 3 OR total_crashes >= 3 OR total_vehicles_involved >= 3 OR lower(damage_severity) IN ('demolished(repair impractical)', 'severe'), false) THEN 'severe'
          WHEN coalesce(total_casualty IN (0, 1) OR (total_crashes = 1 AND lower(damage_severity) IN ('minor', 'no damage (none visible)')), false) THEN 'minor'
          WHEN coalesce(total_casualty BETWEEN 1 AND 2 OR (total_crashes BETWEEN 1 AND 2 AND lower(damage_severity) = 'moderate'), false) THEN 'moderate'
          ELSE 'unknown' END AS crash_severity
      FROM pairs),
cells AS (SELECT round(latitude::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lat_bin,
                   round(longitude::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lon_bin, time_period,
                   min({'year': year, 'month': month, 'day': day, 'municipality': municipality, 'region': region, 'crash_severity': crash_severity}) AS r,
                   min(weather) AS weather, min(season) AS season, min(road_condition) AS road_condition, min(road_surface) AS road_surface,
                   sum(total_crashes) AS total_crashes,
                   avg(CASE crash_severity WHEN 'minor' THEN 1 WHEN 'moderate' THEN 2 WHEN 'severe' THEN 3 ELSE 0 END) AS avg_severity_weight,
                   avg(speed_limit_km_h) AS avg_speed_limit, avg(total_vehicles_involved) AS avg_total_vehicles_involved,
                   avg(total_casualty) AS avg_total_casualty, avg(is_intersection_crash) AS pct_intersection_crash,
                   avg(pedestrian_involved) AS pct_pedestrian_involved, avg(distraction_involved) AS pct_distraction_involved,
                   avg(drug_involved) AS pct_drug_involved, avg(impaired_involved) AS pct_impaired_involved,
                   avg(speed_involved) AS pct_speed_involved, avg(is_weekend) AS pct_is_weekend, avg(is_rush_hour) AS pct_is_rush_hour
            FROM (SELECT DISTINCT * FROM f) GROUP BY ALL)
SELECT lat_bin, lon_bin, time_period, r.year AS year, r.month AS month, r.day AS day, r.municipality AS municipality, r.region AS region, r.crash_severity AS crash_severity, weather, season, road_condition, road_surface, total_crashes, avg_severity_weight, avg_speed_limit, avg_total_vehicles_involved, avg_total_casualty, pct_intersection_crash, pct_pedestrian_involved, pct_distraction_involved, pct_drug_involved, pct_impaired_involved, pct_speed_involved, pct_is_weekend, pct_is_rush_hour FROM cells
