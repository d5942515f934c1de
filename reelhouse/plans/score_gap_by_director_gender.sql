-- Scores of movies by women beside those by men of the same genre and year.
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
genres AS (
WITH genre_rows AS (
  SELECT CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS id, regexp_replace(genre, '^\s+|\s+$', '', 'g') AS spelling
  FROM genre_extract
),
genre_keyed AS (
  SELECT id, spelling, lower(spelling) AS key FROM genre_rows
  WHERE id IS NOT NULL AND spelling IS NOT NULL AND lower(spelling) <> ''
),
canon AS (
  SELECT key, spelling AS genre FROM (
    SELECT key, spelling, row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, spelling) AS r
    FROM genre_keyed GROUP BY key, spelling) WHERE r = 1
),
genres AS (
  SELECT g.id, c.genre, count(*) AS rows FROM genre_keyed g JOIN canon c USING (key) GROUP BY g.id, c.genre
)
SELECT id, genre, rows FROM genres
),
directed AS (
  SELECT l.id, min(gender_class) AS by_class FROM links l JOIN dp ON dp.kind = 'directors' AND dp.id = l.director_id
  WHERE gender_class IS NOT NULL GROUP BY l.id HAVING count(DISTINCT gender_class) = 1
),
films AS (
  SELECT g.genre, s.year, s.score, d.by_class FROM state s JOIN directed d USING (id) JOIN genres g USING (id)
  WHERE s.year IS NOT NULL AND isfinite(s.score)
),
compared AS (
  SELECT f.*, (SELECT avg(m.score) FROM films m WHERE m.by_class = 'M' AND m.genre = f.genre AND m.year = f.year) AS counterpart FROM films f
)
SELECT genre, count(*) FILTER (WHERE by_class = 'F') AS female_movies, count(*) FILTER (WHERE by_class = 'M') AS male_movies,
       count(*) FILTER (WHERE by_class = 'F' AND counterpart IS NOT NULL) AS matched_movies,
       avg(score) FILTER (WHERE by_class = 'F' AND counterpart IS NOT NULL) AS female_score,
       avg(counterpart) FILTER (WHERE by_class = 'F') AS male_score
FROM compared GROUP BY genre
