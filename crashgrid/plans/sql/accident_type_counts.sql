-- Rows per distinct non-null accident_type of police_entity.
SELECT accident_type, count(*) AS rows FROM police_entity WHERE accident_type IS NOT NULL GROUP BY accident_type
