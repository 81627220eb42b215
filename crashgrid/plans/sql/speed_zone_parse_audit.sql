-- Each distinct speed-zone text with its parsed limit and rows per extract.
WITH z AS (SELECT speed_zone, 1 AS l, 0 AS f FROM police_location UNION ALL SELECT speed_zone, 0, 1 FROM police_factors)
SELECT speed_zone, TRY_CAST(NULLIF(regexp_extract(speed_zone, '[0-9]+'), '') AS INTEGER) AS speed_limit_km_h,
       sum(l) AS location_rows, sum(f) AS factors_rows
FROM z GROUP BY speed_zone
