-- Claim rows whose municipality-with-boundary text equals the plain name, and all rows.
SELECT count(*) FILTER (WHERE municipality_with_boundary = municipality_name) AS same_rows, count(*) AS total_rows FROM crash_claims
