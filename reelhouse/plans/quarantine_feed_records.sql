-- Records each ingest drops, with the reason.
WITH allfeeds AS (
  SELECT 'movies' AS topic, "partition", "offset", "timestamp", value FROM movie_feed
  UNION ALL SELECT 'roles', "partition", "offset", "timestamp", value FROM role_feed
  UNION ALL SELECT 'directors', "partition", "offset", "timestamp", value FROM movie_director_feed
),
alltxt AS (SELECT *, string_split(coalesce(try(decode(value)), replace(replace(replace(replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)), '\x5C', '\')), ';') AS a FROM allfeeds),
req AS (SELECT *, CASE topic WHEN 'movies' THEN 4 WHEN 'roles' THEN 3 ELSE 2 END AS pos FROM alltxt),
v AS (SELECT *, CASE
    WHEN value IS NULL THEN 'null_payload'
    WHEN len(a) < pos THEN 'missing_field'
    WHEN topic = 'movies' AND (TRY_CAST(trim(a[4], ' ' || chr(9) || chr(13) || chr(10)) AS FLOAT) IS NULL OR isnan(TRY_CAST(trim(a[4], ' ' || chr(9) || chr(13) || chr(10)) AS FLOAT))) THEN 'bad_value'
    WHEN topic = 'directors' AND TRY_CAST(regexp_extract(a[2], '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 'bad_value'
  END AS reason FROM req)
SELECT topic, "partition", "offset", value, reason FROM v WHERE reason IS NOT NULL
