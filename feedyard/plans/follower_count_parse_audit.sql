-- uses clean_feeds
SELECT follower_count_raw AS raw_follower_count, any_value(follower_count) AS parsed_follower_count,
       count(*) AS records
FROM pin_clean GROUP BY follower_count_raw
