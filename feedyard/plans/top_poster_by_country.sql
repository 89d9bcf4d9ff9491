-- uses clean_feeds
SELECT country, poster_name, follower_count FROM (
    SELECT country, poster_name, max(follower_count) AS follower_count,
           max(max(follower_count)) OVER (PARTITION BY country) AS best
    FROM pin_geo GROUP BY country, poster_name) WHERE follower_count = best ORDER BY country NULLS FIRST, poster_name NULLS FIRST
