-- Normalised full names held by two or more person ids, per kind.
WITH people AS (
  SELECT 'directors' AS kind, "index", id, first_name, last_name, gender, year FROM director_extract
  UNION ALL
  SELECT 'actors', "index", id, first_name, last_name, gender, year FROM actor_extract
),
k AS (
  SELECT DISTINCT kind, CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS id, lower(trim(regexp_replace(nfc_normalize(first_name || ' ' || last_name), '\s+', ' ', 'g'))) AS name_key
  FROM people WHERE TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT kind, name_key, list_sort(list(id)) AS ids FROM k GROUP BY kind, name_key HAVING count(*) >= 2
