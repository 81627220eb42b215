"""Fixed, all-nullable schemas of the raw inputs, bound by column name.

Raw inputs are read with these declared schemas rather than inferred ones, so a
malformed file cannot silently change a column's type.  They are written in
Spark's own schema language.
"""

from __future__ import annotations

# Police crash reports with municipality and no causes.
POLICE_LOCATION = (
    "municipality string, year int, accident_type string, collision_type string, "
    "crash_configuration string, cyclist_involved string, hit_and_run_indicator string, "
    "impact_with_animal string, month string, motorcycle_involved string, "
    "pedestrian_involved string, region string, road_condition string, weather string, "
    "crash_count int, total_casualty int, total_vehicles_involved int, in_parking_lot string, "
    "land_use string, light string, on_road string, pedestrian_activity string, "
    "road_character string, road_class string, road_surface string, speed_advisory string, "
    "speed_zone string, traffic_control string, traffic_flow string")

# Police crash reports with causes and no municipality.
POLICE_FACTORS = (
    "region string, year int, accident_type string, alcohol_involved string, "
    "collision_type string, crash_configuration string, cyclist_involved string, "
    "distraction_involved string, driving_too_fast string, drug_involved string, "
    "exceeding_speed string, excessive_speed string, fell_asleep string, "
    "impact_with_animal string, impaired_involved string, month string, "
    "motorcycle_involved string, pedestrian_involved string, road_condition string, "
    "speed_involved string, weather string, crash_count int, total_casualty int, "
    "total_vehicles_involved int, communication_video_equipment string, "
    "driver_in_ext_distraction string, driver_inattentive string, "
    "driving_without_due_care string, hit_and_run_indicator string, in_parking_lot string, "
    "land_use string, light string, on_road string, pedestrian_activity string, "
    "road_character string, road_class string, road_surface string, speed_advisory string, "
    "speed_zone string, traffic_control string, traffic_flow string")

# Vehicles, people and pedestrians involved in crashes.
POLICE_ENTITY = (
    "region string, year int, accident_type string, age_range string, "
    "contributing_factor_1 string, contributing_factor_2 string, contributing_factor_3 string, "
    "contributing_factor_4 string, crash_configuration string, entity_type string, "
    "gender string, month string, vehicle_type string, vehicle_use string, entity_count int, "
    "collision_type string, damage_location string, damage_severity string, "
    "driver_license_jurisdiction string, pre_action string, travel_direction string, "
    "vehicle_body_style string, vehicle_jurisdiction string, vehicle_make string, "
    "vehicle_model_year int")

# Insurer crash counts; the only crash source with coordinates.
CRASH_CLAIMS = (
    "crash_breakdown_2 string, date_of_loss_year int, animal_flag string, "
    "crash_severity string, cyclist_flag string, day_of_week string, "
    "derived_crash_configuration string, heavy_vehicle_flag string, intersection_crash string, "
    "month_of_year string, motorcycle_flag string, municipality_name_ifnull string, "
    "parked_vehicle_flag string, parking_lot_flag string, pedestrian_flag string, "
    "region string, street_full_name_ifnull string, time_category string, "
    "municipality_name string, road_location_description string, street_full_name string, "
    "metric_selector int, total_crashes int, total_victims int, latitude double, "
    "cross_street_full_name string, longitude double, mid_block_crash string, "
    "municipality_with_boundary string")

# Geocoded points that the feeds poll; x is longitude and y latitude.
POLL_SITES = (
    "address_string string, full_address string, score int, precision string, "
    "faults string, x double, y double, notes string")

# A message topic as delivered by the broker.
MESSAGES = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestamp_type int")

# Raw provider replies to weather requests.
WEATHER_REPLIES = (
    "site_address string, latitude double, longitude double, requested_at timestamp, "
    "http_status int, body string")

# Raw provider replies to traffic-flow requests.
FLOW_REPLIES = (
    "point string, requested_at timestamp, http_status int, body string")

TABLE_SCHEMAS = {
    "police_location": POLICE_LOCATION,
    "police_factors": POLICE_FACTORS,
    "police_entity": POLICE_ENTITY,
    "crash_claims": CRASH_CLAIMS,
    "poll_sites": POLL_SITES,
    "weather_messages": MESSAGES,
    "traffic_messages": MESSAGES,
    "weather_replies": WEATHER_REPLIES,
    "flow_replies": FLOW_REPLIES,
}
