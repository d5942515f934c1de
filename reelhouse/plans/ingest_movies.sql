-- Movie records with a usable score, parsed by position.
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
movies AS (SELECT * FROM movie_rows WHERE score IS NOT NULL AND NOT isnan(score))
SELECT CAST(NULL AS BIGINT) AS "index", CAST(id AS BIGINT) AS id, title, CAST(year AS BIGINT) AS year, score, CAST(genre_id AS BIGINT) AS genre_id FROM movies
