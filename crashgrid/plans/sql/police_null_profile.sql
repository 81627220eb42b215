-- Nulls per column of each police extract.
SELECT 'police_location' AS extract, 'municipality' AS column_name, count(*) - count(municipality) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'year' AS column_name, count(*) - count(year) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'accident_type' AS column_name, count(*) - count(accident_type) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'collision_type' AS column_name, count(*) - count(collision_type) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'crash_configuration' AS column_name, count(*) - count(crash_configuration) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'cyclist_involved' AS column_name, count(*) - count(cyclist_involved) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'hit_and_run_indicator' AS column_name, count(*) - count(hit_and_run_indicator) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'impact_with_animal' AS column_name, count(*) - count(impact_with_animal) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'month' AS column_name, count(*) - count(month) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'motorcycle_involved' AS column_name, count(*) - count(motorcycle_involved) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'pedestrian_involved' AS column_name, count(*) - count(pedestrian_involved) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'region' AS column_name, count(*) - count(region) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'road_condition' AS column_name, count(*) - count(road_condition) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'weather' AS column_name, count(*) - count(weather) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'crash_count' AS column_name, count(*) - count(crash_count) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'total_casualty' AS column_name, count(*) - count(total_casualty) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'total_vehicles_involved' AS column_name, count(*) - count(total_vehicles_involved) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'in_parking_lot' AS column_name, count(*) - count(in_parking_lot) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'land_use' AS column_name, count(*) - count(land_use) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'light' AS column_name, count(*) - count(light) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'on_road' AS column_name, count(*) - count(on_road) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'pedestrian_activity' AS column_name, count(*) - count(pedestrian_activity) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'road_character' AS column_name, count(*) - count(road_character) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'road_class' AS column_name, count(*) - count(road_class) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'road_surface' AS column_name, count(*) - count(road_surface) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'speed_advisory' AS column_name, count(*) - count(speed_advisory) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'speed_zone' AS column_name, count(*) - count(speed_zone) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'traffic_control' AS column_name, count(*) - count(traffic_control) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_location' AS extract, 'traffic_flow' AS column_name, count(*) - count(traffic_flow) AS nulls, count(*) AS rows FROM police_location
UNION ALL SELECT 'police_factors' AS extract, 'region' AS column_name, count(*) - count(region) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'year' AS column_name, count(*) - count(year) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'accident_type' AS column_name, count(*) - count(accident_type) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'alcohol_involved' AS column_name, count(*) - count(alcohol_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'collision_type' AS column_name, count(*) - count(collision_type) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'crash_configuration' AS column_name, count(*) - count(crash_configuration) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'cyclist_involved' AS column_name, count(*) - count(cyclist_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'distraction_involved' AS column_name, count(*) - count(distraction_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'driving_too_fast' AS column_name, count(*) - count(driving_too_fast) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'drug_involved' AS column_name, count(*) - count(drug_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'exceeding_speed' AS column_name, count(*) - count(exceeding_speed) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'excessive_speed' AS column_name, count(*) - count(excessive_speed) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'fell_asleep' AS column_name, count(*) - count(fell_asleep) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'impact_with_animal' AS column_name, count(*) - count(impact_with_animal) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'impaired_involved' AS column_name, count(*) - count(impaired_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'month' AS column_name, count(*) - count(month) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'motorcycle_involved' AS column_name, count(*) - count(motorcycle_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'pedestrian_involved' AS column_name, count(*) - count(pedestrian_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'road_condition' AS column_name, count(*) - count(road_condition) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'speed_involved' AS column_name, count(*) - count(speed_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'weather' AS column_name, count(*) - count(weather) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'crash_count' AS column_name, count(*) - count(crash_count) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'total_casualty' AS column_name, count(*) - count(total_casualty) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'total_vehicles_involved' AS column_name, count(*) - count(total_vehicles_involved) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'communication_video_equipment' AS column_name, count(*) - count(communication_video_equipment) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'driver_in_ext_distraction' AS column_name, count(*) - count(driver_in_ext_distraction) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'driver_inattentive' AS column_name, count(*) - count(driver_inattentive) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'driving_without_due_care' AS column_name, count(*) - count(driving_without_due_care) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'hit_and_run_indicator' AS column_name, count(*) - count(hit_and_run_indicator) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'in_parking_lot' AS column_name, count(*) - count(in_parking_lot) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'land_use' AS column_name, count(*) - count(land_use) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'light' AS column_name, count(*) - count(light) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'on_road' AS column_name, count(*) - count(on_road) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'pedestrian_activity' AS column_name, count(*) - count(pedestrian_activity) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'road_character' AS column_name, count(*) - count(road_character) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'road_class' AS column_name, count(*) - count(road_class) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'road_surface' AS column_name, count(*) - count(road_surface) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'speed_advisory' AS column_name, count(*) - count(speed_advisory) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'speed_zone' AS column_name, count(*) - count(speed_zone) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'traffic_control' AS column_name, count(*) - count(traffic_control) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_factors' AS extract, 'traffic_flow' AS column_name, count(*) - count(traffic_flow) AS nulls, count(*) AS rows FROM police_factors
UNION ALL SELECT 'police_entity' AS extract, 'region' AS column_name, count(*) - count(region) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'year' AS column_name, count(*) - count(year) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'accident_type' AS column_name, count(*) - count(accident_type) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'age_range' AS column_name, count(*) - count(age_range) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'contributing_factor_1' AS column_name, count(*) - count(contributing_factor_1) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'contributing_factor_2' AS column_name, count(*) - count(contributing_factor_2) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'contributing_factor_3' AS column_name, count(*) - count(contributing_factor_3) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'contributing_factor_4' AS column_name, count(*) - count(contributing_factor_4) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'crash_configuration' AS column_name, count(*) - count(crash_configuration) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'entity_type' AS column_name, count(*) - count(entity_type) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'gender' AS column_name, count(*) - count(gender) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'month' AS column_name, count(*) - count(month) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'vehicle_type' AS column_name, count(*) - count(vehicle_type) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'vehicle_use' AS column_name, count(*) - count(vehicle_use) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'entity_count' AS column_name, count(*) - count(entity_count) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'collision_type' AS column_name, count(*) - count(collision_type) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'damage_location' AS column_name, count(*) - count(damage_location) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'damage_severity' AS column_name, count(*) - count(damage_severity) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'driver_license_jurisdiction' AS column_name, count(*) - count(driver_license_jurisdiction) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'pre_action' AS column_name, count(*) - count(pre_action) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'travel_direction' AS column_name, count(*) - count(travel_direction) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'vehicle_body_style' AS column_name, count(*) - count(vehicle_body_style) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'vehicle_jurisdiction' AS column_name, count(*) - count(vehicle_jurisdiction) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'vehicle_make' AS column_name, count(*) - count(vehicle_make) AS nulls, count(*) AS rows FROM police_entity
UNION ALL SELECT 'police_entity' AS extract, 'vehicle_model_year' AS column_name, count(*) - count(vehicle_model_year) AS nulls, count(*) AS rows FROM police_entity
