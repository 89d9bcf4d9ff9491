-- uses clean_feeds
SELECT country, max(category) AS category, max(category_count) AS category_count
FROM (SELECT country, category, count(category) AS category_count FROM pin_geo GROUP BY ALL) GROUP BY country ORDER BY country NULLS FIRST
