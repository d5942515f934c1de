-- Female rows of the actors export with a non-NULL full name, typed id and year.
SELECT CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS id,
       first_name || ' ' || last_name AS name,
       CAST(TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS year,
       gender
FROM actor_extract
WHERE gender = 'F' AND first_name IS NOT NULL AND last_name IS NOT NULL
