-- uses clean_feeds
SELECT post_year, category, count(category) AS category_count FROM pin_geo GROUP BY ALL ORDER BY category NULLS FIRST, post_year NULLS FIRST
