-- Topic rows that are not a JSON object, or whose key is not a whole number.
SELECT feed, topic_partition, record_offset, landed_at, value,
       CASE WHEN NOT is_object THEN 'value is not a JSON object'
            ELSE 'key is absent, null or not a whole number' END AS reason
FROM (
    SELECT feed, topic_partition, record_offset, landed_at, value, is_object,
           is_object AND coalesce(regexp_matches(key_text, '^\s*[+-]?[0-9]+\s*$')
                                  AND TRY_CAST(trim(key_text) AS BIGINT) IS NOT NULL, false) AS key_ok
    FROM (
        SELECT *, CASE WHEN is_object THEN value->>('$.' || key_field) END AS key_text
        FROM (
            SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
            FROM (SELECT 'pin' AS feed, 'index' AS key_field, * FROM pin_topic
                  UNION ALL SELECT 'geo', 'ind', * FROM geo_topic
                  UNION ALL SELECT 'user', 'ind', * FROM user_topic))))
WHERE NOT key_ok
