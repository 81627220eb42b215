-- Nulls per column of the insurer claims extract.
SELECT 'crash_breakdown_2' AS column_name, count(*) - count(crash_breakdown_2) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'date_of_loss_year' AS column_name, count(*) - count(date_of_loss_year) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'animal_flag' AS column_name, count(*) - count(animal_flag) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'crash_severity' AS column_name, count(*) - count(crash_severity) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'cyclist_flag' AS column_name, count(*) - count(cyclist_flag) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'day_of_week' AS column_name, count(*) - count(day_of_week) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'derived_crash_configuration' AS column_name, count(*) - count(derived_crash_configuration) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'heavy_vehicle_flag' AS column_name, count(*) - count(heavy_vehicle_flag) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'intersection_crash' AS column_name, count(*) - count(intersection_crash) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'month_of_year' AS column_name, count(*) - count(month_of_year) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'motorcycle_flag' AS column_name, count(*) - count(motorcycle_flag) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'municipality_name_ifnull' AS column_name, count(*) - count(municipality_name_ifnull) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'parked_vehicle_flag' AS column_name, count(*) - count(parked_vehicle_flag) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'parking_lot_flag' AS column_name, count(*) - count(parking_lot_flag) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'pedestrian_flag' AS column_name, count(*) - count(pedestrian_flag) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'region' AS column_name, count(*) - count(region) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'street_full_name_ifnull' AS column_name, count(*) - count(street_full_name_ifnull) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'time_category' AS column_name, count(*) - count(time_category) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'municipality_name' AS column_name, count(*) - count(municipality_name) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'road_location_description' AS column_name, count(*) - count(road_location_description) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'street_full_name' AS column_name, count(*) - count(street_full_name) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'metric_selector' AS column_name, count(*) - count(metric_selector) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'total_crashes' AS column_name, count(*) - count(total_crashes) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'total_victims' AS column_name, count(*) - count(total_victims) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'latitude' AS column_name, count(*) - count(latitude) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'cross_street_full_name' AS column_name, count(*) - count(cross_street_full_name) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'longitude' AS column_name, count(*) - count(longitude) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'mid_block_crash' AS column_name, count(*) - count(mid_block_crash) AS nulls, count(*) AS rows FROM crash_claims
UNION ALL SELECT 'municipality_with_boundary' AS column_name, count(*) - count(municipality_with_boundary) AS nulls, count(*) AS rows FROM crash_claims
