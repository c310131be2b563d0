-- The moves whose name ends in a number.
SELECT *, CAST(regexp_extract(name, '/(\d{1,18})$', 1) AS BIGINT) AS number
FROM moves
WHERE regexp_matches(name, '/\d{1,18}$')
