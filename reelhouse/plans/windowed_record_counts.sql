-- Records per topic in epoch-aligned 15-minute windows.
WITH allfeeds AS (
  SELECT 'movies' AS topic, "partition", "offset", "timestamp", value FROM movie_feed
  UNION ALL SELECT 'roles', "partition", "offset", "timestamp", value FROM role_feed
  UNION ALL SELECT 'directors', "partition", "offset", "timestamp", value FROM movie_director_feed
),
b AS (SELECT topic, CAST(floor(epoch_us("timestamp") / 900000000) AS BIGINT) * 900000000 AS s FROM allfeeds)
SELECT topic, to_timestamp((s) / 1000000) AS window_start, to_timestamp((s + 900000000) / 1000000) AS window_end, count(*) AS records FROM b GROUP BY topic, s
