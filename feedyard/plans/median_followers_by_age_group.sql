-- uses clean_feeds
SELECT age_group, CAST(quantile_disc(follower_count, 0.5) AS BIGINT) AS median_follower_count FROM pin_user GROUP BY ALL ORDER BY age_group NULLS FIRST
