-- Per point and local hour: windows, mean speed, mean free-flow speed and their ratio.
WITH td AS (WITH m AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END AS j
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
       FROM (SELECT *, timezone('America/Los_Angeles', window_start) AS l FROM tw0))
SELECT latitude, longitude, hour, count(*) AS windows, avg(avg_speed::VARCHAR::DECIMAL(38,18))::DOUBLE AS mean_speed,
       avg(avg_flow_speed::VARCHAR::DECIMAL(38,18))::DOUBLE AS mean_flow_speed,
       CASE WHEN avg(avg_flow_speed::VARCHAR::DECIMAL(38,18))::DOUBLE <> 0
            THEN avg(avg_speed::VARCHAR::DECIMAL(38,18))::DOUBLE / avg(avg_flow_speed::VARCHAR::DECIMAL(38,18))::DOUBLE END AS speed_ratio
FROM tw GROUP BY latitude, longitude, hour
