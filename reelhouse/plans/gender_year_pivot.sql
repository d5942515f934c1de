-- Rows of class F, M and unclassified per kind and year.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
),
c AS (SELECT kind, TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year, CASE WHEN lower(trim(gender)) IN ('f', 'female') THEN 'F' WHEN lower(trim(gender)) IN ('m', 'male') THEN 'M' END AS cls FROM people)
SELECT kind, year, count(*) FILTER (WHERE cls = 'F') AS f_rows, count(*) FILTER (WHERE cls = 'M') AS m_rows, count(*) FILTER (WHERE cls IS NULL) AS other_rows FROM c GROUP BY kind, year
