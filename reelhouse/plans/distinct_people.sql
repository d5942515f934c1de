-- One record per kind and person id from the row with the smallest index.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
),
chosen AS (
  SELECT kind, CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS pid, first_name, last_name, gender, year,
         count(*) OVER (PARTITION BY kind, CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT)) AS n,
         row_number() OVER (PARTITION BY kind, CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT)
                            ORDER BY TRY_CAST("index" AS BIGINT), "index", first_name, last_name, gender, year) AS r
  FROM people
),
dp AS (
  SELECT kind, pid AS id, first_name || ' ' || last_name AS name, CASE WHEN lower(trim(gender)) IN ('f', 'female') THEN 'F' WHEN lower(trim(gender)) IN ('m', 'male') THEN 'M' END AS gender_class,
         TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year, n AS rows
  FROM chosen WHERE pid IS NOT NULL AND r = 1
)
SELECT kind, id, name, gender_class, year, rows FROM dp
