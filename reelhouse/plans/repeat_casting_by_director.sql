-- Per director: dated cast places and those going to actors cast in an earlier year.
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
rf_txt AS (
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
places AS (SELECT l.director_id, p.id, p.actor_id, s.year FROM links l JOIN pairs p USING (id) JOIN state s ON s.id = p.id AND s.year IS NOT NULL),
firsts AS (SELECT director_id, actor_id, min(year) AS first_year FROM places GROUP BY 1, 2)
SELECT director_id, count(*) AS cast_places, count(*) FILTER (WHERE year > first_year) AS repeat_places, count(DISTINCT actor_id) AS distinct_actors,
       count(*) FILTER (WHERE year > first_year) / count(*) AS repeat_share
FROM places JOIN firsts USING (director_id, actor_id) GROUP BY director_id
