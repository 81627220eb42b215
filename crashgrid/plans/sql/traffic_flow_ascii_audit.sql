-- Raw traffic-flow values, their ASCII-only form, and rows in both extracts.
WITH t AS (SELECT traffic_flow FROM police_location UNION ALL SELECT traffic_flow FROM police_factors)
SELECT traffic_flow, regexp_replace(traffic_flow, '[^\x00-\x7F]', '', 'g') AS cleaned,
       regexp_replace(traffic_flow, '[^\x00-\x7F]', '', 'g') <> traffic_flow AS changed, count(*) AS rows
FROM t WHERE traffic_flow IS NOT NULL GROUP BY traffic_flow
