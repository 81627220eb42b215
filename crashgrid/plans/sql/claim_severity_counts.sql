-- Rows per distinct non-null crash_severity of crash_claims.
SELECT crash_severity, count(*) AS rows FROM crash_claims WHERE crash_severity IS NOT NULL GROUP BY crash_severity
