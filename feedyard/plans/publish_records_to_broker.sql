-- One record per source row, sent to the topic of its feed.
SELECT 'feed.pin' AS destination, count(*) AS records FROM pin_source
UNION ALL SELECT 'feed.geo', count(*) FROM geo_source
UNION ALL SELECT 'feed.user', count(*) FROM user_source
