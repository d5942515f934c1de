-- Movies sent with two or more distinct versions, with oldest and newest score.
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
c AS (SELECT * FROM movies WHERE id IS NOT NULL),
hi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, "partition" ORDER BY "offset" DESC) AS r FROM c) WHERE r = 1),
lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, "partition" ORDER BY "offset") AS r FROM c) WHERE r = 1),
newest AS (SELECT id, score FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS r FROM hi) WHERE r = 1),
oldest AS (SELECT id, score FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS r FROM lo) WHERE r = 1),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, title, year, score, genre_id FROM c) GROUP BY id)
SELECT CAST(v.id AS BIGINT) AS id, v.versions, o.score AS first_score, n.score AS last_score
FROM v JOIN oldest o USING (id) JOIN newest n USING (id) WHERE v.versions >= 2
