-- Title keys (NFC, trimmed, spaces collapsed, case folded) held by two or more movies.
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
k AS (SELECT id, year, lower(trim(regexp_replace(nfc_normalize(title), '\s+', ' ', 'g'))) AS title_key FROM state WHERE title IS NOT NULL)
SELECT title_key, list_sort(list(DISTINCT id)) AS ids, min(year) AS first_year, max(year) AS last_year
FROM k GROUP BY title_key HAVING count(DISTINCT id) >= 2
