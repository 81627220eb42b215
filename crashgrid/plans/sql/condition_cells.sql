-- Cells and times of day with both weather and traffic conditions.
WITH wd AS (WITH m AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END AS j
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
cc AS (SELECT * FROM wr JOIN tr USING (lat_bin, lon_bin, time_period))
SELECT * FROM cc
