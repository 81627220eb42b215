-- Renamed claims columns with the street-and-municipality label.
SELECT date_of_loss_year AS year, crash_severity, day_of_week AS day,
       derived_crash_configuration AS crash_configuration, intersection_crash AS is_intersection_crash,
       month_of_year AS month, pedestrian_flag, region, street_full_name_ifnull AS street,
       time_category AS time, municipality_name AS municipality, total_crashes, total_victims,
       latitude, cross_street_full_name AS cross_street, longitude,
       concat_ws(', ', street_full_name_ifnull, municipality_name) AS city
FROM crash_claims
