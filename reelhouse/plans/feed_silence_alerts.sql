-- Silences of at least a minute per topic partition, by producer time.
WITH allfeeds AS (
  SELECT 'movies' AS topic, "partition", "offset", "timestamp" FROM movie_feed
  UNION ALL SELECT 'roles', "partition", "offset", "timestamp" FROM role_feed
  UNION ALL SELECT 'directors', "partition", "offset", "timestamp" FROM movie_director_feed
),
clocks AS (
  SELECT DISTINCT topic, "partition", max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS clock
  FROM allfeeds
),
silences AS (
  SELECT topic, "partition", clock AS silent_from,
         lead(clock) OVER (PARTITION BY topic, "partition" ORDER BY clock) AS resumed_at
  FROM clocks
)
SELECT topic, "partition", silent_from, resumed_at FROM silences
WHERE coalesce(resumed_at, (SELECT max("timestamp") FROM allfeeds)) >= silent_from + INTERVAL 1 MINUTE
