-- Female actors rows per lenient-integer year; NULL year is its own group.
SELECT TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year,
       count(*) AS Count_Female_actors
FROM actor_extract
WHERE gender = 'F'
GROUP BY 1
