-- Female rows rolled up year, decade, kind, all.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
),
f AS (SELECT kind, TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year FROM people WHERE gender = 'F'),
d AS (SELECT kind, year, year - year % 10 AS decade FROM f)
SELECT CASE grouping(kind, decade, year) WHEN 0 THEN 'year' WHEN 1 THEN 'decade' WHEN 3 THEN 'kind' ELSE 'all' END AS level, kind, CAST(decade AS INTEGER) AS decade, CAST(year AS INTEGER) AS year, count(*) AS female_rows
FROM d GROUP BY ROLLUP (kind, decade, year)
