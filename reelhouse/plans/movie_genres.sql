-- Genre export rows with a genre, typed id and year.
SELECT CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS id,
       genre,
       CAST(TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS year
FROM genre_extract
WHERE genre IS NOT NULL
