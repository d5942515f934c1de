-- Per linked director: movies, scored movies, mean score, year span, name.
WITH mf_txt AS (
  SELECT "partition", "offset", "timestamp", value, string_split(coalesce(try(decode(value)), replace(replace(replace(replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)), '\x5C', '\')), ';') AS a
  FROM movie_feed
),
movie_rows AS (
  SELECT "partition", "offset", "timestamp",
         TRY_CAST(regexp_extract(a[1], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS id, a[2] AS title, TRY_CAST(regexp_extract(a[3], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS year,
         CAST(TRY_CAST(trim(a[4], ' ' || chr(9) || chr(13) || chr(10)) AS FLOAT) AS DOUBLE) AS score, TRY_CAST(regexp_extract(a[5], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS genre_id
  FROM mf_txt
),
movies AS (SELECT * FROM movie_rows WHERE score IS NOT NULL AND NOT isnan(score)),
per_part AS (
  SELECT *, row_number() OVER (PARTITION BY id, "partition" ORDER BY "offset" DESC) AS rn
  FROM movies WHERE id IS NOT NULL
),
state AS (
  SELECT CAST(id AS BIGINT) AS id, title, CAST(year AS BIGINT) AS year, score, CAST(genre_id AS BIGINT) AS genre_id,
         "partition", "offset"
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS r2
        FROM per_part WHERE rn = 1)
  WHERE r2 = 1
),
finite AS (SELECT * FROM state WHERE score IS NOT NULL AND NOT isnan(score) AND NOT isinf(score)),
lf_txt AS (
  SELECT "partition", "offset", "timestamp", value, string_split(coalesce(try(decode(value)), replace(replace(replace(replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)), '\x5C', '\')), ';') AS a
  FROM movie_director_feed
),
link_rows AS (
  SELECT "partition", "offset", "timestamp", TRY_CAST(regexp_extract(a[1], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS id, TRY_CAST(regexp_extract(a[2], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS director_id FROM lf_txt
),
links AS (
  SELECT CAST(id AS BIGINT) AS id, CAST(director_id AS BIGINT) AS director_id, count(*) AS links
  FROM link_rows WHERE id IS NOT NULL AND director_id IS NOT NULL GROUP BY 1, 2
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
),
j AS (SELECT l.director_id, l.id, s.year, s.score FROM links l LEFT JOIN state s USING (id)),
agg AS (SELECT director_id, count(*) AS movies, count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND NOT isinf(score)) AS scored_movies, avg(score) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND NOT isinf(score)) AS avg_score, min(year) AS first_year, max(year) AS last_year FROM j GROUP BY director_id)
SELECT a.director_id, d.name, movies, scored_movies, avg_score, first_year, last_year FROM agg a LEFT JOIN (SELECT id, name FROM dp WHERE kind = 'directors') d ON d.id = a.director_id
