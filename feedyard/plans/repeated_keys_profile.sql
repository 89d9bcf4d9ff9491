-- uses clean_feeds
SELECT feed, ind, count(DISTINCT (topic_partition, record_offset)) AS sends, count(*) AS deliveries FROM (
    SELECT 'pin' AS feed, ind, topic_partition, record_offset FROM pin_clean
    UNION ALL SELECT 'geo', ind, topic_partition, record_offset FROM geo_clean
    UNION ALL SELECT 'user', ind, topic_partition, record_offset FROM user_clean)
WHERE ind IS NOT NULL GROUP BY feed, ind HAVING count(*) > 1
