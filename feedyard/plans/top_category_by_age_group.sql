-- uses clean_feeds
SELECT age_group, category, category_count FROM (
    SELECT age_group, category, count(category) AS category_count,
           max(count(category)) OVER (PARTITION BY age_group) AS best
    FROM pin_user GROUP BY age_group, category) WHERE category_count = best ORDER BY age_group NULLS FIRST, category NULLS FIRST
