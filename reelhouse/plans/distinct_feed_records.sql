-- One row per distinct payload per topic partition.
WITH allfeeds AS (
  SELECT 'movies' AS topic, "partition", "offset", "timestamp", value FROM movie_feed
  UNION ALL SELECT 'roles', "partition", "offset", "timestamp", value FROM role_feed
  UNION ALL SELECT 'directors', "partition", "offset", "timestamp", value FROM movie_director_feed
)
SELECT topic, "partition", value, min("offset") AS first_offset, arg_min("timestamp", "offset") AS first_timestamp, count(*) AS copies FROM allfeeds WHERE value IS NOT NULL GROUP BY 1, 2, 3
