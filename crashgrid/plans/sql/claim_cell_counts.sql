-- Claims and summed crashes per map cell and time of day.
WITH c AS (SELECT round(latitude::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lat_bin,
                  round(longitude::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS lon_bin,
                  CASE time_category WHEN '00:00-02:59' THEN 'night' WHEN '03:00-05:59' THEN 'night'
                       WHEN '06:00-08:59' THEN 'morning' WHEN '09:00-11:59' THEN 'morning'
                       WHEN '12:00-14:59' THEN 'afternoon' WHEN '15:00-17:59' THEN 'afternoon'
                       WHEN '18:00-20:59' THEN 'evening' WHEN '21:00-23:59' THEN 'evening' END AS time_period,
                  total_crashes
           FROM crash_claims WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT lat_bin, lon_bin, time_period, count(*) AS claim_rows, sum(total_crashes) AS total_crashes
FROM c WHERE time_period IS NOT NULL GROUP BY ALL
