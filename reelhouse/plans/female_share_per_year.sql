-- Share of class F among class F or M rows per kind and year.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
),
c AS (SELECT kind, CAST(TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS year, CASE WHEN lower(trim(gender)) IN ('f', 'female') THEN 'F' WHEN lower(trim(gender)) IN ('m', 'male') THEN 'M' END AS cls FROM people)
SELECT kind, year, count(*) FILTER (WHERE cls = 'F') AS female_rows, count(*) FILTER (WHERE cls = 'M') AS male_rows, count(*) FILTER (WHERE cls = 'F') / count(*) AS female_share FROM c WHERE year IS NOT NULL AND cls IS NOT NULL GROUP BY kind, year
