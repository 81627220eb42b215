-- The ten municipality names with the most claim rows.
SELECT row_number() OVER (ORDER BY count(*) DESC, municipality_name ASC) AS rank, municipality_name, count(*) AS rows
FROM crash_claims WHERE municipality_name IS NOT NULL GROUP BY municipality_name
ORDER BY rows DESC, municipality_name ASC LIMIT 10
