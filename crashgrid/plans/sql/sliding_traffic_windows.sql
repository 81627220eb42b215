-- Ten-minute traffic windows starting every minute, per point.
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
s AS (SELECT time_bucket(INTERVAL 1 minute, event_time) - k * INTERVAL 1 minute AS window_start, *
        FROM td CROSS JOIN range(0, 10) AS r(k) WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 minute AS window_end, latitude, longitude, avg(current_speed) AS avg_speed,
       avg(free_flow_speed) AS avg_flow_speed, avg(current_travel_time) AS avg_travel_time,
       avg(free_flow_travel_time) AS avg_flow_travel_time, avg(speed_diff) AS avg_speed_diff, count(*) AS readings
FROM s GROUP BY window_start, latitude, longitude
