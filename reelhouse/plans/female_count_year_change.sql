-- Year-over-year change of female rows per kind.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
),
c AS (SELECT kind, TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year, count(*) AS n FROM people WHERE gender = 'F' AND TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL GROUP BY 1, 2)
SELECT a.kind, a.year, a.n AS female_rows, coalesce(b.n, 0) AS prev_rows, a.n - coalesce(b.n, 0) AS change FROM c a LEFT JOIN c b ON a.kind = b.kind AND b.year = a.year - 1
