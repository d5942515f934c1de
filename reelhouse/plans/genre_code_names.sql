-- The genre that most current movies with each genre code have.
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
codes AS (SELECT genre_id, count(*) AS movies FROM state WHERE genre_id IS NOT NULL GROUP BY genre_id),
matches AS (SELECT s.genre_id, g.genre, count(*) AS n FROM state s JOIN genres g ON g.id = s.id GROUP BY s.genre_id, g.genre),
best AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY n DESC, genre) = 1)
SELECT c.genre_id, b.genre, c.movies, coalesce(b.n, 0) AS matching_movies FROM codes c LEFT JOIN best b ON b.genre_id = c.genre_id
