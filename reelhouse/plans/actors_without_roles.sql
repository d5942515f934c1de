-- Actors of the export with no cast pair.
WITH rf_txt AS (
  SELECT "partition", "offset", "timestamp", value, string_split(coalesce(try(decode(value)), replace(replace(replace(replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)), '\x5C', '\')), ';') AS a
  FROM role_feed
),
roles AS (
  SELECT "partition", "offset", "timestamp", TRY_CAST(regexp_extract(a[1], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS id, TRY_CAST(regexp_extract(a[2], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS actor_id, a[3] AS role
  FROM rf_txt WHERE a[3] IS NOT NULL
),
pairs AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS id, CAST(actor_id AS BIGINT) AS actor_id
  FROM roles WHERE id IS NOT NULL AND actor_id IS NOT NULL
),
people AS (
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
SELECT id, name, gender_class FROM dp WHERE kind = 'actors' AND id NOT IN (SELECT actor_id FROM pairs)
