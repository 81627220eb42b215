-- Index of every seen categorical value (most frequent first) and the fixed label codes.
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
            FROM (SELECT DISTINCT * FROM f) GROUP BY ALL),
prof AS (SELECT lat_bin, lon_bin, time_period, r.year AS year, r.month AS month, r.day AS day, r.municipality AS municipality, r.region AS region, r.crash_severity AS crash_severity, weather, season, road_condition, road_surface, total_crashes, avg_severity_weight, avg_speed_limit, avg_total_vehicles_involved, avg_total_casualty, pct_intersection_crash, pct_pedestrian_involved, pct_distraction_involved, pct_drug_involved, pct_impaired_involved, pct_speed_involved, pct_is_weekend, pct_is_rush_hour FROM cells),
wd AS (WITH m AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END AS j
           FROM weather_messages),
t AS (SELECT "partition", "offset", j,
             json_type(j, '$.name') AS t_name, json_type(j, '$.latitude') AS t_lat, json_type(j, '$.longitude') AS t_lon,
             json_type(j, '$.date') AS t_date, json_type(j, '$.weather') AS t_w, json_type(j, '$.weather_description') AS t_wd,
             json_type(j, '$.temp') AS t_temp, json_type(j, '$.visibility') AS t_vis, json_type(j, '$.clouds') AS t_cl,
             json_type(j, '$.rain') AS t_rain, json_type(j, '$.snow') AS t_snow FROM m)
SELECT "partition", "offset",
       CASE WHEN t_name = 'VARCHAR' THEN j->>'$.name' END AS name,
       round((CASE WHEN t_lat IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.latitude')::DOUBLE END)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS latitude,
       round((CASE WHEN t_lon IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.longitude')::DOUBLE END)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS longitude,
       TRY_CAST(CASE WHEN t_date = 'VARCHAR' THEN j->>'$.date' END AS TIMESTAMPTZ) AS event_time,
       CASE WHEN t_w = 'VARCHAR' THEN j->>'$.weather' END AS weather,
       CASE WHEN t_wd = 'VARCHAR' THEN j->>'$.weather_description' END AS weather_description,
       CASE WHEN t_temp IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.temp')::DOUBLE END AS temp,
       CASE WHEN t_vis IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.visibility' AS INTEGER) END AS visibility,
       CASE WHEN t_cl IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.clouds' AS INTEGER) END AS clouds,
       CASE WHEN t_rain IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.rain')::DOUBLE END AS rain,
       CASE WHEN t_snow IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.snow')::DOUBLE END AS snow
FROM t),
ww0 AS (SELECT time_bucket(INTERVAL 1 minute, event_time) AS window_start, latitude, longitude,
               avg(temp::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_temp, avg(visibility) AS avg_visibility, avg(clouds) AS avg_clouds,
               max(rain) AS max_rain, max(snow) AS max_snow, min(lower(weather)) AS last_weather,
               min(lower(weather_description)) AS last_weather_description, min(name) AS municipality
        FROM wd WHERE event_time IS NOT NULL GROUP BY ALL),
ww AS (SELECT window_start, window_start + INTERVAL 1 minute AS window_end, latitude, longitude, avg_temp, avg_visibility,
              avg_clouds, max_rain, max_snow, last_weather, last_weather_description, municipality,
              month(l) AS month, day(l) AS day, hour(l) AS hour, dayofweek(l) + 1 AS day_of_week,
       CASE WHEN hour(l) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(l) BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN hour(l) BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS time_period,
       CASE WHEN month(l) IN (3, 4, 5) THEN 'spring' WHEN month(l) IN (6, 7, 8) THEN 'summer'
            WHEN month(l) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
       CASE WHEN dayofweek(l) IN (0, 6) THEN 1 ELSE 0 END AS pct_is_weekend,
       CASE WHEN hour(l) BETWEEN 7 AND 9 OR hour(l) BETWEEN 16 AND 18 THEN 1 ELSE 0 END AS pct_is_rush_hour
       FROM (SELECT *, timezone('America/Los_Angeles', window_start) AS l FROM ww0)),
wr AS (SELECT round((latitude)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lat_bin, round((longitude)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lon_bin, CASE WHEN hour BETWEEN 6 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 17 THEN 'afternoon'
                    WHEN hour BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS time_period,
               avg(avg_temp::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_temp, avg(avg_visibility::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_visibility, avg(avg_clouds::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_clouds,
               avg(max_rain::VARCHAR::DECIMAL(38,18))::DOUBLE AS max_rain, avg(max_snow::VARCHAR::DECIMAL(38,18))::DOUBLE AS max_snow, min(last_weather) AS last_weather,
               min(last_weather_description) AS last_weather_description
        FROM ww GROUP BY ALL),
td AS (WITH m AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END AS j
           FROM traffic_messages),
d AS (SELECT "partition", "offset",
       round((CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.latitude')::DOUBLE END)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS latitude,
       round((CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.longitude')::DOUBLE END)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS longitude,
       CASE WHEN json_type(j, '$.current_speed') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.current_speed' AS INTEGER) END AS current_speed,
       CASE WHEN json_type(j, '$.free_flow_speed') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.free_flow_speed' AS INTEGER) END AS free_flow_speed,
       CASE WHEN json_type(j, '$.current_travel_time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.current_travel_time' AS INTEGER) END AS current_travel_time,
       CASE WHEN json_type(j, '$.free_flow_travel_time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.free_flow_travel_time' AS INTEGER) END AS free_flow_travel_time,
       CASE WHEN json_type(j, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.confidence')::DOUBLE END AS confidence,
       CASE WHEN json_type(j, '$.road_closure') = 'BOOLEAN' THEN (j->>'$.road_closure')::BOOLEAN END AS road_closure,
       TRY_CAST(CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN j->>'$.date' END AS TIMESTAMPTZ) AS event_time
      FROM m)
SELECT *, current_speed - free_flow_speed AS speed_diff FROM d),
tw0 AS (SELECT time_bucket(INTERVAL 1 minute, event_time) AS window_start, latitude, longitude,
               avg(current_speed) AS avg_speed, avg(free_flow_speed) AS avg_flow_speed,
               avg(current_travel_time) AS avg_travel_time, avg(free_flow_travel_time) AS avg_flow_travel_time,
               avg(speed_diff) AS avg_speed_diff, max(road_closure::INTEGER)::DOUBLE AS had_closure
        FROM td WHERE event_time IS NOT NULL GROUP BY ALL),
tw AS (SELECT window_start, window_start + INTERVAL 1 minute AS window_end, latitude, longitude, avg_speed, avg_flow_speed,
              avg_travel_time, avg_flow_travel_time, avg_speed_diff, had_closure,
              month(l) AS month, day(l) AS day, hour(l) AS hour, dayofweek(l) + 1 AS day_of_week,
       CASE WHEN hour(l) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(l) BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN hour(l) BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS time_period,
       CASE WHEN month(l) IN (3, 4, 5) THEN 'spring' WHEN month(l) IN (6, 7, 8) THEN 'summer'
            WHEN month(l) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
       CASE WHEN dayofweek(l) IN (0, 6) THEN 1 ELSE 0 END AS pct_is_weekend,
       CASE WHEN hour(l) BETWEEN 7 AND 9 OR hour(l) BETWEEN 16 AND 18 THEN 1 ELSE 0 END AS pct_is_rush_hour
       FROM (SELECT *, timezone('America/Los_Angeles', window_start) AS l FROM tw0)),
tr AS (SELECT round((latitude)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lat_bin, round((longitude)::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lon_bin, CASE WHEN hour BETWEEN 6 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 17 THEN 'afternoon'
                    WHEN hour BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS time_period,
               avg(avg_speed::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_speed, avg(avg_flow_speed::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_flow_speed, avg(avg_travel_time::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_travel_time,
               avg(avg_flow_travel_time::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_flow_travel_time, avg((avg_speed - avg_flow_speed)::VARCHAR::DECIMAL(38,18))::DOUBLE AS avg_speed_diff,
               sum(had_closure) AS had_closure
        FROM tw GROUP BY ALL),
cc AS (SELECT * FROM wr JOIN tr USING (lat_bin, lon_bin, time_period)),
en AS (SELECT prof.*, cc.avg_temp, cc.avg_visibility, cc.avg_clouds, cc.max_rain, cc.max_snow, cc.avg_speed, cc.avg_flow_speed, cc.avg_travel_time, cc.avg_flow_travel_time, cc.avg_speed_diff, cc.had_closure, cc.last_weather, cc.last_weather_description FROM prof LEFT JOIN cc USING (lat_bin, lon_bin, time_period)),
fill AS (SELECT avg(avg_temp::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_temp, avg(avg_visibility::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_visibility, avg(avg_clouds::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_clouds, avg(max_rain::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_max_rain, avg(max_snow::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_max_snow, avg(avg_speed::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_speed, avg(avg_flow_speed::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_flow_speed, avg(avg_travel_time::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_travel_time, avg(avg_flow_travel_time::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_flow_travel_time, avg(avg_speed_diff::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_avg_speed_diff, avg(had_closure::VARCHAR::DECIMAL(38,18))::DOUBLE AS f_had_closure, (SELECT last_weather FROM en WHERE last_weather IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS f_last_weather, (SELECT last_weather_description FROM en WHERE last_weather_description IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS f_last_weather_description FROM en),
feat AS (SELECT lat_bin AS lat_bin, lon_bin AS lon_bin, time_period AS time_period, year AS year, month AS month, day AS day, municipality AS municipality, region AS region, crash_severity AS crash_severity, weather AS weather, season AS season, road_condition AS road_condition, road_surface AS road_surface, total_crashes AS total_crashes, round(printf('%.20f', (avg_severity_weight)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_severity_weight, round(printf('%.20f', (avg_speed_limit)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_speed_limit, round(printf('%.20f', (avg_total_vehicles_involved)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_total_vehicles_involved, round(printf('%.20f', (avg_total_casualty)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_total_casualty, round(printf('%.20f', (pct_intersection_crash)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_intersection_crash, round(printf('%.20f', (pct_pedestrian_involved)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_pedestrian_involved, round(printf('%.20f', (pct_distraction_involved)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_distraction_involved, round(printf('%.20f', (pct_drug_involved)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_drug_involved, round(printf('%.20f', (pct_impaired_involved)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_impaired_involved, round(printf('%.20f', (pct_speed_involved)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_speed_involved, round(printf('%.20f', (pct_is_weekend)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_is_weekend, round(printf('%.20f', (pct_is_rush_hour)::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS pct_is_rush_hour, round(printf('%.20f', (coalesce(avg_temp, f_avg_temp, 0))::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_temp, round(printf('%.20f', (coalesce(avg_visibility, f_avg_visibility, 0))::DOUBLE)::DECIMAL(38,20), 0)::DOUBLE AS avg_visibility, round(printf('%.20f', (coalesce(avg_clouds, f_avg_clouds, 0))::DOUBLE)::DECIMAL(38,20), 1)::DOUBLE AS avg_clouds, coalesce(max_rain, f_max_rain, 0) AS max_rain, coalesce(max_snow, f_max_snow, 0) AS max_snow, round(printf('%.20f', (coalesce(avg_speed, f_avg_speed, 0))::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_speed, round(printf('%.20f', (coalesce(avg_flow_speed, f_avg_flow_speed, 0))::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_flow_speed, round(printf('%.20f', (coalesce(avg_travel_time, f_avg_travel_time, 0))::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_travel_time, round(printf('%.20f', (coalesce(avg_flow_travel_time, f_avg_flow_travel_time, 0))::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS avg_flow_travel_time, coalesce(avg_speed_diff, f_avg_speed_diff, 0) AS avg_speed_diff, round(printf('%.20f', (coalesce(had_closure, f_had_closure, 0))::DOUBLE)::DECIMAL(38,20), 2)::DOUBLE AS had_closure, coalesce(last_weather, f_last_weather, 'Unknown') AS last_weather, coalesce(last_weather_description, f_last_weather_description, 'Unknown') AS last_weather_description FROM en CROSS JOIN fill),
idx AS (SELECT 'municipality' AS column_name, municipality AS value, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, municipality) - 1)::INTEGER AS index FROM feat WHERE municipality IS NOT NULL GROUP BY municipality
UNION ALL SELECT 'time_period' AS column_name, time_period AS value, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, time_period) - 1)::INTEGER AS index FROM feat WHERE time_period IS NOT NULL GROUP BY time_period
UNION ALL SELECT 'weather' AS column_name, weather AS value, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, weather) - 1)::INTEGER AS index FROM feat WHERE weather IS NOT NULL GROUP BY weather
UNION ALL SELECT 'season' AS column_name, season AS value, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, season) - 1)::INTEGER AS index FROM feat WHERE season IS NOT NULL GROUP BY season
UNION ALL SELECT 'road_condition' AS column_name, road_condition AS value, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, road_condition) - 1)::INTEGER AS index FROM feat WHERE road_condition IS NOT NULL GROUP BY road_condition
UNION ALL SELECT 'last_weather' AS column_name, last_weather AS value, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, last_weather) - 1)::INTEGER AS index FROM feat WHERE last_weather IS NOT NULL GROUP BY last_weather
UNION ALL SELECT 'last_weather_description' AS column_name, last_weather_description AS value, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, last_weather_description) - 1)::INTEGER AS index FROM feat WHERE last_weather_description IS NOT NULL GROUP BY last_weather_description),
sc AS (SELECT *, total_crashes * avg_severity_weight AS risk_score FROM feat),
sranks AS (SELECT risk_score AS s, count(*) OVER (ORDER BY risk_score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                  count(*) OVER () AS n FROM sc WHERE risk_score IS NOT NULL),
scut AS (SELECT min(s) FILTER (WHERE cum * 10 >= 5 * n) AS q50, min(s) FILTER (WHERE cum * 10 >= 8 * n) AS q80 FROM sranks),
lab AS (SELECT sc.*, CASE WHEN risk_score > q80 THEN 'high' WHEN risk_score > q50 THEN 'moderate' ELSE 'low' END AS hotspot_risk_level FROM sc CROSS JOIN scut),
codes AS (SELECT * FROM (VALUES ('low', 0), ('moderate', 1), ('high', 2)) AS v(value, index))
SELECT column_name, value, frequency, index FROM idx
UNION ALL
SELECT 'hotspot_risk_level', codes.value, coalesce(count(lab.hotspot_risk_level), 0) AS frequency, codes.index
FROM codes LEFT JOIN lab ON lab.hotspot_risk_level = codes.value GROUP BY codes.value, codes.index
