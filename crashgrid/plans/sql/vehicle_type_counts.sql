-- Rows per distinct non-null vehicle_type of police_entity.
SELECT vehicle_type, count(*) AS rows FROM police_entity WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
