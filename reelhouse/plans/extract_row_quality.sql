-- Rows per extract and defect.
WITH d AS (
  SELECT 'directors' AS extract, count(*) FILTER (WHERE TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL) AS bad_id, count(*) FILTER (WHERE TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL) AS bad_year,
         count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL) AS missing_name,
         count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('F', 'M')) AS odd_gender, 0 AS missing_genre,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, first_name, last_name, gender, year FROM director_extract)) AS repeated_row
  FROM director_extract
), a AS (
  SELECT 'actors', count(*) FILTER (WHERE TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL), count(*) FILTER (WHERE TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL),
         count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL),
         count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('F', 'M')), 0,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, first_name, last_name, gender, year FROM actor_extract))
  FROM actor_extract
), g AS (
  SELECT 'genres', count(*) FILTER (WHERE TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL), count(*) FILTER (WHERE TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL), 0, 0,
         count(*) FILTER (WHERE genre IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, genre, year FROM genre_extract))
  FROM genre_extract
), u AS (SELECT * FROM d UNION ALL SELECT * FROM a UNION ALL SELECT * FROM g)
SELECT extract, problem, rows FROM (UNPIVOT u ON bad_id, bad_year, missing_name, odd_gender, missing_genre, repeated_row INTO NAME problem VALUE rows) WHERE rows > 0
