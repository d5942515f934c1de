-- Running total of female rows per kind by year.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
),
c AS (SELECT kind, TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year, count(*) AS n FROM people WHERE gender = 'F' AND TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL GROUP BY 1, 2)
SELECT kind, year, n AS female_rows, sum(n) OVER (PARTITION BY kind ORDER BY year ROWS UNBOUNDED PRECEDING) AS cumulative_rows FROM c
