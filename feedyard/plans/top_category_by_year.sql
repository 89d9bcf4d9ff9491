-- uses clean_feeds
SELECT post_year, category, category_count FROM (
    SELECT post_year, category, count(category) AS category_count,
           max(count(category)) OVER (PARTITION BY post_year) AS best
    FROM pin_geo GROUP BY post_year, category) WHERE category_count = best ORDER BY post_year NULLS FIRST, category NULLS FIRST
