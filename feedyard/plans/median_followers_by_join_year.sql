-- uses clean_feeds
SELECT year_joined, CAST(quantile_disc(follower_count, 0.5) AS BIGINT) AS median_follower_count FROM pin_user GROUP BY ALL ORDER BY year_joined NULLS FIRST
