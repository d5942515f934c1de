-- Records per topic and UTC hour with NULL and repeated payloads.
WITH allfeeds AS (
  SELECT 'movies' AS topic, "partition", "offset", "timestamp", value FROM movie_feed
  UNION ALL SELECT 'roles', "partition", "offset", "timestamp", value FROM role_feed
  UNION ALL SELECT 'directors', "partition", "offset", "timestamp", value FROM movie_director_feed
),
flag AS (SELECT *, CASE WHEN value IS NOT NULL AND "offset" > min("offset") OVER (PARTITION BY topic, "partition", value) THEN 1 ELSE 0 END AS rep FROM allfeeds)
SELECT topic, to_timestamp((CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) * 3600000000) / 1000000) AS hour, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_payloads, sum(rep) AS repeats FROM flag GROUP BY 1, 2
