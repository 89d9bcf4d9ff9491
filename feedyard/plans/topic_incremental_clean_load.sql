-- uses clean_feeds
SELECT 'pin' AS feed, count(*) AS rows_written FROM pin_read
UNION ALL SELECT 'geo', count(*) FROM geo_read
UNION ALL SELECT 'user', count(*) FROM user_read
