-- Clean factors extract: complete rows, speed zone parsed, traffic flow stripped to ASCII.
SELECT region, year, month, light, accident_type, collision_type, crash_configuration,
       pedestrian_involved, road_condition, weather, road_surface, speed_advisory, traffic_control,
       regexp_replace(traffic_flow, '[^\x00-\x7F]', '', 'g') AS traffic_flow,
       total_casualty, total_vehicles_involved,
       TRY_CAST(NULLIF(regexp_extract(speed_zone, '[0-9]+'), '') AS INTEGER) AS speed_limit_km_h,
       alcohol_involved, distraction_involved, driving_too_fast, drug_involved, exceeding_speed,
       excessive_speed, fell_asleep, impaired_involved, speed_involved, driver_inattentive
FROM police_factors
WHERE region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND light IS NOT NULL
  AND accident_type IS NOT NULL AND collision_type IS NOT NULL AND crash_configuration IS NOT NULL
  AND pedestrian_involved IS NOT NULL AND road_condition IS NOT NULL AND weather IS NOT NULL
  AND road_surface IS NOT NULL AND speed_advisory IS NOT NULL AND speed_zone IS NOT NULL
  AND traffic_control IS NOT NULL AND traffic_flow IS NOT NULL AND total_casualty IS NOT NULL
  AND total_vehicles_involved IS NOT NULL AND alcohol_involved IS NOT NULL
  AND distraction_involved IS NOT NULL AND driving_too_fast IS NOT NULL AND drug_involved IS NOT NULL
  AND exceeding_speed IS NOT NULL AND excessive_speed IS NOT NULL AND fell_asleep IS NOT NULL
  AND impaired_involved IS NOT NULL AND speed_involved IS NOT NULL AND driver_inattentive IS NOT NULL
