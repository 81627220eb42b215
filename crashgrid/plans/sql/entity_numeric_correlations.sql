-- Pearson correlation of every ordered pair of the entity extract's numeric columns.
WITH v AS (SELECT year::DOUBLE AS year, entity_count::DOUBLE AS entity_count, vehicle_model_year::DOUBLE AS vehicle_model_year FROM police_entity),
p AS (SELECT 'year' AS a, 'year' AS b, year AS x, year AS y FROM v
      UNION ALL SELECT 'year', 'entity_count', year, entity_count FROM v
      UNION ALL SELECT 'year', 'vehicle_model_year', year, vehicle_model_year FROM v
      UNION ALL SELECT 'entity_count', 'year', entity_count, year FROM v
      UNION ALL SELECT 'entity_count', 'entity_count', entity_count, entity_count FROM v
      UNION ALL SELECT 'entity_count', 'vehicle_model_year', entity_count, vehicle_model_year FROM v
      UNION ALL SELECT 'vehicle_model_year', 'year', vehicle_model_year, year FROM v
      UNION ALL SELECT 'vehicle_model_year', 'entity_count', vehicle_model_year, entity_count FROM v
      UNION ALL SELECT 'vehicle_model_year', 'vehicle_model_year', vehicle_model_year, vehicle_model_year FROM v),
s AS (SELECT a, b, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
      FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY a, b)
SELECT a AS column_a, b AS column_b, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS correlation, n AS pairs FROM s
