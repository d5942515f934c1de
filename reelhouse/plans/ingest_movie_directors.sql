-- Movie-director link records with a director id.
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
)
SELECT CAST(id AS BIGINT) AS id, CAST(director_id AS BIGINT) AS director_id FROM link_rows WHERE director_id IS NOT NULL
