-- Rows per distinct non-null month_of_year of crash_claims.
SELECT month_of_year, count(*) AS rows FROM crash_claims WHERE month_of_year IS NOT NULL GROUP BY month_of_year
