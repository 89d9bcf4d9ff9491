-- uses clean_feeds
SELECT age_group, category, count(category) AS category_count FROM pin_user GROUP BY ALL ORDER BY category NULLS FIRST, age_group NULLS FIRST
