-- Activity sessions per topic partition split at gaps of five minutes.
WITH allfeeds AS (
  SELECT 'movies' AS topic, "partition", "offset", "timestamp", value FROM movie_feed
  UNION ALL SELECT 'roles', "partition", "offset", "timestamp", value FROM role_feed
  UNION ALL SELECT 'directors', "partition", "offset", "timestamp", value FROM movie_director_feed
),
o AS (SELECT topic, "partition", "timestamp", CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp")) < 300000000 THEN 0 ELSE 1 END AS new FROM allfeeds),
s AS (SELECT *, sum(new) OVER (PARTITION BY topic, "partition" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT topic, "partition", min("timestamp") AS session_start, max("timestamp") + INTERVAL 5 MINUTE AS session_end, count(*) AS records FROM s GROUP BY topic, "partition", sid
