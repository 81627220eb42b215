-- Weather messages decoded by field name and JSON type, coordinates rounded, event time parsed.
WITH m AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END AS j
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
FROM t
