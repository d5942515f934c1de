-- Every version of each movie with the time span in which it was current.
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
timed AS (
  SELECT *, max("timestamp") OVER (PARTITION BY id, "partition" ORDER BY "offset") AS since FROM movies WHERE id IS NOT NULL
),
compared AS (
  SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR year IS DISTINCT FROM lag(year) OVER w
         OR score IS DISTINCT FROM lag(score) OVER w OR genre_id IS DISTINCT FROM lag(genre_id) OVER w AS changed
  FROM timed WINDOW w AS (PARTITION BY id ORDER BY since, "partition", "offset")
)
SELECT CAST(id AS BIGINT) AS id, row_number() OVER v AS version, title, CAST(year AS BIGINT) AS year, score,
       CAST(genre_id AS BIGINT) AS genre_id, since AS valid_from, lead(since) OVER v AS valid_to
FROM compared WHERE changed WINDOW v AS (PARTITION BY id ORDER BY since, "partition", "offset")
