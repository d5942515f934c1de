-- Share of women among cast and directors per production country.
WITH rf_txt AS (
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
produced AS (
  SELECT DISTINCT movie_id AS id, upper(trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS country
  FROM (SELECT movie_id, unnest(countries) AS code FROM title_countries WHERE movie_id IS NOT NULL)
  WHERE trim(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
casts AS (
  SELECT country, count(*) FILTER (WHERE gender_class = 'F') AS f, count(*) FILTER (WHERE gender_class = 'M') AS m
  FROM produced JOIN pairs USING (id) JOIN dp a ON a.kind = 'actors' AND a.id = actor_id GROUP BY country
),
crews AS (
  SELECT country, count(*) FILTER (WHERE gender_class = 'F') AS f, count(*) FILTER (WHERE gender_class = 'M') AS m
  FROM produced JOIN links USING (id) JOIN dp d ON d.kind = 'directors' AND d.id = director_id GROUP BY country
)
SELECT country, n AS movies, coalesce(c.f, 0) AS female_cast, coalesce(c.m, 0) AS male_cast, c.f / nullif(c.f + c.m, 0) AS female_cast_share,
       coalesce(d.f, 0) AS female_directors, coalesce(d.m, 0) AS male_directors, d.f / nullif(d.f + d.m, 0) AS female_director_share
FROM (SELECT country, count(*) AS n FROM produced GROUP BY country) LEFT JOIN casts c USING (country) LEFT JOIN crews d USING (country)
