-- uses clean_feeds
SELECT g.country, p.category, count(p.category) AS category_count
FROM pin_stream_clean p JOIN geo_stream_clean g ON p.ind = g.ind
GROUP BY g.country, p.category ORDER BY g.country NULLS FIRST, p.category NULLS FIRST
