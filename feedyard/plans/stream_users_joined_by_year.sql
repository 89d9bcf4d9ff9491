-- uses clean_feeds
SELECT CAST(year(date_joined) AS INTEGER) AS year_joined, count(ind) AS number_users_joined
FROM user_stream_clean GROUP BY ALL ORDER BY year_joined NULLS FIRST
