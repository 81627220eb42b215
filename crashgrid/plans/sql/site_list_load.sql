-- Located polling sites with the request point text.
SELECT full_address AS city, y AS latitude, x AS longitude, y::VARCHAR || ',' || x::VARCHAR AS point
FROM poll_sites WHERE x IS NOT NULL AND y IS NOT NULL
