-- Stream rows whose envelope does not decode into a record of the feed named by stream_name.
SELECT feed, stream_name, sequence_number, arrival_time, data, reason FROM (
    SELECT feed, stream_name, sequence_number, arrival_time, data,
           CASE WHEN feed IS NULL THEN 'unknown stream'
                WHEN data IS NULL OR data = '' THEN 'empty envelope'
                WHEN NOT is_object OR data_type NOT IN ('OBJECT', 'NULL') THEN 'envelope or its Data is not a JSON object'
                WHEN data_type IS NULL OR data_type = 'NULL' THEN 'no Data record'
                WHEN key_text IS NULL THEN 'missing key'
                WHEN NOT coalesce(regexp_matches(key_text, '^\s*[+-]?[0-9]+\s*$')
                                  AND TRY_CAST(trim(key_text) AS BIGINT) IS NOT NULL, false)
                     THEN 'key is not a whole number' END AS reason
    FROM (
        SELECT *, CASE WHEN is_object AND data_type = 'OBJECT'
                       THEN data->'$.Data'->>('$.' || CASE feed WHEN 'pin' THEN 'index' ELSE 'ind' END) END AS key_text
        FROM (
            SELECT *, CASE WHEN is_object THEN json_type(data, '$.Data') END AS data_type
            FROM (
                SELECT *, coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AS is_object,
                       nullif(regexp_extract(stream_name, '-(pin|geo|user)$', 1), '') AS feed
                FROM (SELECT * FROM pin_stream UNION ALL SELECT * FROM geo_stream
                      UNION ALL SELECT * FROM user_stream)))))
WHERE reason IS NOT NULL
