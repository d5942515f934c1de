-- Per genre, share of known-gender-directed movies with a female director.
WITH lf_txt AS (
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
genre_rows AS (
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
pm AS (SELECT l.id, bool_or(d.gender_class IN ('F', 'M')) AS known, bool_or(d.gender_class = 'F') AS female FROM links l LEFT JOIN (SELECT id, gender_class FROM dp WHERE kind = 'directors') d ON d.id = l.director_id GROUP BY l.id)
SELECT g.genre, count(*) AS known_movies, count(*) FILTER (WHERE pm.female) AS female_directed, count(*) FILTER (WHERE pm.female) / count(*) AS female_share
FROM genres g JOIN pm ON pm.id = g.id AND pm.known GROUP BY g.genre
