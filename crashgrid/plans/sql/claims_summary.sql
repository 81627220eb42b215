-- Count, mean, sample standard deviation, minimum and maximum of the claims' numeric columns.
WITH v AS (SELECT 'total_crashes' AS column_name, total_crashes::DOUBLE AS x FROM crash_claims
           UNION ALL SELECT 'total_victims', total_victims::DOUBLE FROM crash_claims
           UNION ALL SELECT 'latitude', latitude FROM crash_claims
           UNION ALL SELECT 'longitude', longitude FROM crash_claims)
SELECT column_name, count(*) AS rows, count(x) AS non_null, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, min(x) AS min_value, max(x) AS max_value
FROM v GROUP BY column_name
