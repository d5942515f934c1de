-- Records more than a minute behind the newest earlier timestamp in their partition.
WITH allfeeds AS (
  SELECT 'movies' AS topic, "partition", "offset", "timestamp", value FROM movie_feed
  UNION ALL SELECT 'roles', "partition", "offset", "timestamp", value FROM role_feed
  UNION ALL SELECT 'directors', "partition", "offset", "timestamp", value FROM movie_director_feed
),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM allfeeds)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_seconds FROM h WHERE (epoch_us(high) - epoch_us("timestamp")) / 1e6 > 60
