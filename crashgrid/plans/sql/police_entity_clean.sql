-- Clean entity extract: the nine kept columns of complete rows.
SELECT region, year, month, accident_type, collision_type, crash_configuration,
       damage_location, damage_severity, pre_action
FROM police_entity
WHERE region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND accident_type IS NOT NULL
  AND collision_type IS NOT NULL AND crash_configuration IS NOT NULL AND damage_location IS NOT NULL
  AND damage_severity IS NOT NULL AND pre_action IS NOT NULL
