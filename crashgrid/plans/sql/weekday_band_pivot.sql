-- Claim crashes by day of week against the eight three-hour bands.
SELECT day_of_week,
       sum(total_crashes) FILTER (WHERE time_category = '00:00-02:59') AS h00_02,
       sum(total_crashes) FILTER (WHERE time_category = '03:00-05:59') AS h03_05,
       sum(total_crashes) FILTER (WHERE time_category = '06:00-08:59') AS h06_08,
       sum(total_crashes) FILTER (WHERE time_category = '09:00-11:59') AS h09_11,
       sum(total_crashes) FILTER (WHERE time_category = '12:00-14:59') AS h12_14,
       sum(total_crashes) FILTER (WHERE time_category = '15:00-17:59') AS h15_17,
       sum(total_crashes) FILTER (WHERE time_category = '18:00-20:59') AS h18_20,
       sum(total_crashes) FILTER (WHERE time_category = '21:00-23:59') AS h21_23
FROM crash_claims WHERE day_of_week IS NOT NULL GROUP BY day_of_week
