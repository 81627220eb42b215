-- Rows per distinct non-null year of police_entity.
SELECT year, count(*) AS rows FROM police_entity WHERE year IS NOT NULL GROUP BY year
