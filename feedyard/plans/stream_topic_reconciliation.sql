-- uses clean_feeds
SELECT feed, count(*) FILTER (WHERE t) AS topic_keys, count(*) FILTER (WHERE s) AS stream_keys,
       count(*) FILTER (WHERE t AND s) AS in_both, count(*) FILTER (WHERE t AND NOT s) AS topic_only,
       count(*) FILTER (WHERE s AND NOT t) AS stream_only
FROM (
    SELECT feed, ind, bool_or(src = 'topic') AS t, bool_or(src = 'stream') AS s FROM (
        SELECT 'pin' AS feed, ind, 'topic' AS src FROM pin_clean
        UNION ALL SELECT 'pin', ind, 'stream' FROM pin_stream_clean
        UNION ALL SELECT 'geo', ind, 'topic' FROM geo_clean
        UNION ALL SELECT 'geo', ind, 'stream' FROM geo_stream_clean
        UNION ALL SELECT 'user', ind, 'topic' FROM user_clean
        UNION ALL SELECT 'user', ind, 'stream' FROM user_stream_clean)
    WHERE ind IS NOT NULL GROUP BY feed, ind)
GROUP BY feed
