-- Movie-genre rows with spelling variants merged to the most frequent spelling.
WITH genre_rows AS (
  SELECT CAST(TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS BIGINT) AS id, regexp_replace(genre, '^\s+|\s+$', '', 'g') AS spelling
  FROM genre_extract
),
genre_keyed AS (
  SELECT id, spelling, lower(spelling) AS key FROM genre_rows
  WHERE id IS NOT NULL AND spelling IS NOT NULL AND lower(spelling) <> ''
),
canon AS (
  SELECT key, spelling AS genre FROM (
    SELECT key, spelling, row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, spelling) AS r
    FROM genre_keyed GROUP BY key, spelling) WHERE r = 1
),
genres AS (
  SELECT g.id, c.genre, count(*) AS rows FROM genre_keyed g JOIN canon c USING (key) GROUP BY g.id, c.genre
)
SELECT id, genre, rows FROM genres
