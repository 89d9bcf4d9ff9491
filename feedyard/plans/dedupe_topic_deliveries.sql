-- One row per topic partition and offset; rows sharing both are copies.
SELECT topic_partition, record_offset, any_value(landed_at) AS landed_at, any_value(value) AS value
FROM pin_topic GROUP BY topic_partition, record_offset
