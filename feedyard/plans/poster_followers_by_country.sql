-- uses clean_feeds
SELECT country, poster_name, max(follower_count) AS follower_count FROM pin_geo GROUP BY ALL ORDER BY country NULLS FIRST, poster_name NULLS FIRST
