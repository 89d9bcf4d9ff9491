-- uses clean_feeds
SELECT year_joined, count(ind) AS number_users_joined FROM user_grouped GROUP BY ALL ORDER BY year_joined NULLS FIRST
