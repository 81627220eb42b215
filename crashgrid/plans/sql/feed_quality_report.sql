-- Per feed and UTC day: unreadable, incomplete, re-sent and late messages.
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
wq AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS is_object,
              value, "timestamp" FROM weather_messages),
tq AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS is_object,
              value, "timestamp" FROM traffic_messages),
a AS (SELECT 'weather' AS feed, d."partition", d."offset", d.event_time, q."timestamp", q.value, NOT q.is_object AS not_json,
             (d.name IS NULL OR d.latitude IS NULL OR d.longitude IS NULL OR d.event_time IS NULL OR d.weather IS NULL
              OR d.weather_description IS NULL OR d.temp IS NULL OR d.visibility IS NULL OR d.clouds IS NULL
              OR d.rain IS NULL OR d.snow IS NULL) AS incomplete
      FROM wd d JOIN wq q USING ("partition", "offset")
      UNION ALL
      SELECT 'traffic', d."partition", d."offset", d.event_time, q."timestamp", q.value, NOT q.is_object,
             (d.latitude IS NULL OR d.longitude IS NULL OR d.current_speed IS NULL OR d.free_flow_speed IS NULL
              OR d.current_travel_time IS NULL OR d.free_flow_travel_time IS NULL OR d.confidence IS NULL
              OR d.road_closure IS NULL OR d.event_time IS NULL OR d.speed_diff IS NULL)
      FROM td d JOIN tq q USING ("partition", "offset")),
m AS (SELECT *, max(event_time) OVER (PARTITION BY feed ORDER BY "timestamp", "partition", "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 minute AS watermark,
             row_number() OVER (PARTITION BY feed, value ORDER BY "timestamp", "partition", "offset") > 1 AS resent
      FROM a),
f AS (SELECT *, coalesce(time_bucket(INTERVAL 1 minute, event_time) + INTERVAL 1 minute <= watermark, false) AS late FROM m)
SELECT feed, CAST("timestamp" AS DATE) AS day, count(*) AS messages, count(*) FILTER (WHERE not_json) AS not_json,
       count(*) FILTER (WHERE incomplete) AS incomplete, count(*) FILTER (WHERE resent) AS resent,
       count(*) FILTER (WHERE late) AS late
FROM f GROUP BY ALL
