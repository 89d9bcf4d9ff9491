-- uses clean_feeds
SELECT CAST(row_number() OVER (ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST, poster_name ASC NULLS LAST) AS INTEGER) AS position, country, poster_name, follower_count
FROM (SELECT country, poster_name, max(follower_count) AS follower_count FROM pin_geo GROUP BY ALL)
ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST, poster_name ASC NULLS LAST LIMIT 10
