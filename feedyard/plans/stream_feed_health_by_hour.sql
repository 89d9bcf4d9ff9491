-- Rows, different records, malformed records and posts of each stream and UTC hour.
WITH rows_read AS (
    SELECT 'pin' AS feed, * FROM pin_stream UNION ALL SELECT 'geo', * FROM geo_stream UNION ALL SELECT 'user', * FROM user_stream
),
typed AS (
    SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' AND json_type(data, '$.Data') = 'OBJECT'
                   THEN data->'$.Data'->>(CASE WHEN regexp_matches(stream_name, '-pin$') THEN '$.index' ELSE '$.ind' END) END AS key_text
    FROM rows_read
),
keyed AS (
    SELECT feed, date_trunc('hour', arrival_time) AS hour, shard_id, sequence_number,
           CASE WHEN regexp_matches(stream_name, '-(pin|geo|user)$') AND regexp_matches(key_text, '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(key_text) AS BIGINT) END AS post_key
    FROM typed
)
SELECT feed, hour, count(*) AS rows_read, count(DISTINCT (shard_id, sequence_number)) AS records,
       count(DISTINCT CASE WHEN post_key IS NULL THEN (shard_id, sequence_number) END) AS malformed,
       count(DISTINCT post_key) AS post_keys
FROM keyed GROUP BY feed, hour
