-- uses clean_feeds
SELECT country, category, category_count FROM (
    SELECT country, category, count(category) AS category_count,
           max(count(category)) OVER (PARTITION BY country) AS best
    FROM pin_geo GROUP BY country, category) WHERE category_count = best ORDER BY country NULLS FIRST, category NULLS FIRST
