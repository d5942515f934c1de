-- Female director and actor rows per lenient-integer year, years present on both sides.
WITH d AS (
  SELECT TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year, count(*) AS n
  FROM director_extract WHERE gender = 'F' GROUP BY 1
), a AS (
  SELECT TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year, count(*) AS n
  FROM actor_extract WHERE gender = 'F' GROUP BY 1
)
SELECT CAST(d.year AS BIGINT) AS year, d.n AS Count_Female_directors, a.n AS Count_Female_actors
FROM d JOIN a ON d.year = a.year
ORDER BY year
