-- Female director and actor rows for every year on either side.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
)
SELECT CAST(TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS year, count(*) FILTER (WHERE kind = 'directors') AS Count_Female_directors, count(*) FILTER (WHERE kind = 'actors') AS Count_Female_actors
FROM people WHERE gender = 'F' AND TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL GROUP BY 1
