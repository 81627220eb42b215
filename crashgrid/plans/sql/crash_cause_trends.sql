-- Entities per year and contributing factor, with severe damage and the count of the year before.
WITH named AS (
    SELECT year, unnest(list_distinct([contributing_factor_1, contributing_factor_2, contributing_factor_3, contributing_factor_4])) AS factor,
           coalesce(entity_count, 0) AS n, coalesce(lower(damage_severity) IN ('severe', 'demolished(repair impractical)'), false) AS severe
    FROM police_entity
), yearly AS (
    SELECT year, factor, sum(n)::BIGINT AS entities, coalesce(sum(n) FILTER (severe), 0)::BIGINT AS severe_entities
    FROM named WHERE factor IS NOT NULL GROUP BY year, factor
)
SELECT y.year, y.factor, y.entities, y.severe_entities,
       CASE WHEN y.entities <> 0 THEN y.severe_entities::DOUBLE / y.entities END AS severe_share, p.entities AS previous_entities
FROM yearly y LEFT JOIN yearly p ON p.factor = y.factor AND p.year = y.year - 1
