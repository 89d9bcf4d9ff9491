-- Per feed and topic partition: deliveries that landed before a lower offset of the same
-- partition did, counted once per partition and offset, with the lag in seconds.
WITH deliveries AS (
    SELECT 'pin' AS feed, topic_partition, record_offset, max(landed_at) AS landed_at
    FROM pin_topic GROUP BY topic_partition, record_offset
    UNION ALL
    SELECT 'geo', topic_partition, record_offset, max(landed_at) FROM geo_topic
    GROUP BY topic_partition, record_offset
    UNION ALL
    SELECT 'user', topic_partition, record_offset, max(landed_at) FROM user_topic
    GROUP BY topic_partition, record_offset
),
scored AS (
    SELECT *, max(landed_at) OVER (PARTITION BY feed, topic_partition ORDER BY record_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM deliveries
),
lags AS (
    SELECT *, CASE WHEN landed_at < prior
                   THEN (epoch_us(prior) - epoch_us(landed_at)) / 1e6 END AS lag
    FROM scored
)
SELECT feed, topic_partition, count(*) AS records, count(lag) AS out_of_order,
       count(*) FILTER (WHERE lag > 60) AS late_over_minute,
       count(*) FILTER (WHERE lag > 3600) AS late_over_hour,
       max(lag) AS max_lag_seconds
FROM lags GROUP BY feed, topic_partition
