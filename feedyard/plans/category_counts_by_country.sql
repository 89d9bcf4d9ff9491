-- uses clean_feeds
SELECT country, category, count(category) AS category_count FROM pin_geo GROUP BY ALL ORDER BY country NULLS FIRST, category NULLS FIRST
