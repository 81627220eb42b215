-- Weekday, weekend, month, season, period and rush-hour flags of every claim.
WITH c AS (SELECT lower(day_of_week) AS day, lower(month_of_year) AS month, time_category AS time,
                  CASE lower(day_of_week) WHEN 'monday' THEN 0 WHEN 'tuesday' THEN 1 WHEN 'wednesday' THEN 2 WHEN 'thursday' THEN 3 WHEN 'friday' THEN 4 WHEN 'saturday' THEN 5 WHEN 'sunday' THEN 6 END AS day_numeric,
                  CASE lower(month_of_year) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month_numeric
           FROM crash_claims)
SELECT day, month, time, day_numeric, CASE WHEN day_numeric IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       month_numeric, CASE WHEN month_numeric IN (3, 4, 5) THEN 'spring' WHEN month_numeric IN (6, 7, 8) THEN 'summer' WHEN month_numeric IN (9, 10, 11) THEN 'autumn' WHEN month_numeric IN (12, 1, 2) THEN 'winter' END AS season,
       CASE time WHEN '00:00-02:59' THEN 'night' WHEN '03:00-05:59' THEN 'night' WHEN '06:00-08:59' THEN 'morning' WHEN '09:00-11:59' THEN 'morning' WHEN '12:00-14:59' THEN 'afternoon' WHEN '15:00-17:59' THEN 'afternoon' WHEN '18:00-20:59' THEN 'evening' WHEN '21:00-23:59' THEN 'evening' END AS time_period,
       CASE WHEN time IN ('06:00-08:59', '15:00-17:59') THEN 1 ELSE 0 END AS is_rush_hour
FROM c
