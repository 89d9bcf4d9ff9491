-- Shared cleaning steps: landed topic records read as text, then cleaned.
-- Whole numbers: optional sign and digits with surrounding blanks.
-- Follower counts: digits, optional decimal part, optional k/K/m/M suffix.
-- Stream rows have no offset; their place by shard and sequence number stands in for it.
-- Wire times: MM/dd/yyyy, HH:mm:ss read on the UTC clock.
pin_read AS (
    SELECT topic_partition, record_offset, landed_at,
           value->>'$.index' AS "index", value->>'$.unique_id' AS unique_id,
           value->>'$.title' AS title, value->>'$.description' AS description,
           value->>'$.poster_name' AS poster_name, value->>'$.follower_count' AS follower_count,
           value->>'$.tag_list' AS tag_list, value->>'$.is_image_or_video' AS is_image_or_video,
           value->>'$.image_src' AS image_src, value->>'$.downloaded' AS downloaded,
           value->>'$.save_location' AS save_location, value->>'$.category' AS category
    FROM pin_topic
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
geo_read AS (
    SELECT topic_partition, record_offset, landed_at,
           value->>'$.ind' AS ind, value->>'$.timestamp' AS "timestamp",
           value->>'$.latitude' AS latitude, value->>'$.longitude' AS longitude,
           value->>'$.country' AS country
    FROM geo_topic
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
user_read AS (
    SELECT topic_partition, record_offset, landed_at,
           value->>'$.ind' AS ind, value->>'$.first_name' AS first_name,
           value->>'$.last_name' AS last_name, value->>'$.age' AS age,
           value->>'$.date_joined' AS date_joined
    FROM user_topic
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
pin_stream_read AS (
    SELECT NULL::INTEGER AS topic_partition, rank() OVER (ORDER BY shard_id, sequence_number) AS record_offset,
           arrival_time AS landed_at,
           data->'$.Data'->>'$.index' AS "index", data->'$.Data'->>'$.unique_id' AS unique_id,
           data->'$.Data'->>'$.title' AS title, data->'$.Data'->>'$.description' AS description,
           data->'$.Data'->>'$.poster_name' AS poster_name,
           data->'$.Data'->>'$.follower_count' AS follower_count,
           data->'$.Data'->>'$.tag_list' AS tag_list,
           data->'$.Data'->>'$.is_image_or_video' AS is_image_or_video,
           data->'$.Data'->>'$.image_src' AS image_src, data->'$.Data'->>'$.downloaded' AS downloaded,
           data->'$.Data'->>'$.save_location' AS save_location, data->'$.Data'->>'$.category' AS category
    FROM pin_stream
    WHERE regexp_matches(stream_name, '-pin$')
      AND CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' AND json_type(data, '$.Data') = 'OBJECT'
               ELSE false END
),
geo_stream_read AS (
    SELECT NULL::INTEGER AS topic_partition, rank() OVER (ORDER BY shard_id, sequence_number) AS record_offset,
           arrival_time AS landed_at,
           data->'$.Data'->>'$.ind' AS ind, data->'$.Data'->>'$.timestamp' AS "timestamp",
           data->'$.Data'->>'$.latitude' AS latitude, data->'$.Data'->>'$.longitude' AS longitude,
           data->'$.Data'->>'$.country' AS country
    FROM geo_stream
    WHERE regexp_matches(stream_name, '-geo$')
      AND CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' AND json_type(data, '$.Data') = 'OBJECT'
               ELSE false END
),
user_stream_read AS (
    SELECT NULL::INTEGER AS topic_partition, rank() OVER (ORDER BY shard_id, sequence_number) AS record_offset,
           arrival_time AS landed_at,
           data->'$.Data'->>'$.ind' AS ind, data->'$.Data'->>'$.first_name' AS first_name,
           data->'$.Data'->>'$.last_name' AS last_name, data->'$.Data'->>'$.age' AS age,
           data->'$.Data'->>'$.date_joined' AS date_joined
    FROM user_stream
    WHERE regexp_matches(stream_name, '-user$')
      AND CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' AND json_type(data, '$.Data') = 'OBJECT'
               ELSE false END
),
pin_blank AS (
    SELECT topic_partition, record_offset, landed_at,
           nullif("index", '') AS "index", nullif(unique_id, '') AS unique_id,
           nullif(nullif(title, ''), 'No Title Data Available') AS title,
           nullif(nullif(description, ''), 'No description available Story format') AS description,
           nullif(poster_name, '') AS poster_name,
           follower_count AS follower_count_raw,
           nullif(nullif(follower_count, ''), 'User Info Error') AS fc,
           nullif(nullif(tag_list, ''), 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
           nullif(is_image_or_video, '') AS is_image_or_video,
           nullif(nullif(image_src, ''), 'Image src error.') AS image_src,
           nullif(save_location, '') AS save_location, nullif(category, '') AS category, src
    FROM (SELECT *, 'topic' AS src FROM pin_read UNION ALL SELECT *, 'stream' AS src FROM pin_stream_read)
),
pin_all_clean AS (
    SELECT src, topic_partition, record_offset, landed_at,
           CASE WHEN regexp_matches("index", '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim("index") AS BIGINT) END AS ind,
           unique_id, title, description,
           CASE WHEN regexp_matches(fc, '^ *([0-9]+)(\.([0-9]+))? *([kKmM]?) *$') THEN TRY_CAST(
               TRY_CAST(regexp_extract(fc, '^ *([0-9]+)(\.([0-9]+))? *([kKmM]?) *$', 1) AS HUGEINT)
               * CASE lower(regexp_extract(fc, '^ *([0-9]+)(\.([0-9]+))? *([kKmM]?) *$', 4))
                     WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END
               + CASE lower(regexp_extract(fc, '^ *([0-9]+)(\.([0-9]+))? *([kKmM]?) *$', 4))
                     WHEN 'k' THEN CAST(rpad(regexp_extract(fc, '^ *([0-9]+)(\.([0-9]+))? *([kKmM]?) *$', 3), 3, '0') AS HUGEINT)
                     WHEN 'm' THEN CAST(rpad(regexp_extract(fc, '^ *([0-9]+)(\.([0-9]+))? *([kKmM]?) *$', 3), 6, '0') AS HUGEINT)
                     ELSE 0 END
               AS BIGINT) END AS follower_count,
           follower_count_raw, poster_name, tag_list, is_image_or_video, image_src,
           replace(save_location, 'Local save in ', '') AS save_location, category
    FROM pin_blank
),
pin_clean AS (SELECT * EXCLUDE (src) FROM pin_all_clean WHERE src = 'topic'),
pin_stream_clean AS (SELECT * EXCLUDE (src) FROM pin_all_clean WHERE src = 'stream'),
geo_all_clean AS (
    SELECT src, topic_partition, record_offset, landed_at,
           CASE WHEN regexp_matches(nullif(ind, ''), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(ind) AS BIGINT) END AS ind,
           nullif(country, '') AS country,
           [TRY_CAST(nullif(latitude, '') AS DOUBLE), TRY_CAST(nullif(longitude, '') AS DOUBLE)] AS coordinates,
           CASE WHEN regexp_matches("timestamp", '^[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN timezone('UTC', try_strptime("timestamp", '%m/%d/%Y, %H:%M:%S')) END AS "timestamp",
           "timestamp" AS timestamp_raw
    FROM (SELECT *, 'topic' AS src FROM geo_read UNION ALL SELECT *, 'stream' AS src FROM geo_stream_read)
),
geo_clean AS (SELECT * EXCLUDE (src) FROM geo_all_clean WHERE src = 'topic'),
geo_stream_clean AS (SELECT * EXCLUDE (src) FROM geo_all_clean WHERE src = 'stream'),
user_all_clean AS (
    SELECT src, topic_partition, record_offset, landed_at,
           CASE WHEN regexp_matches(nullif(ind, ''), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(ind) AS BIGINT) END AS ind,
           concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS user_name,
           CASE WHEN regexp_matches(nullif(age, ''), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
           CASE WHEN regexp_matches(date_joined, '^[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN timezone('UTC', try_strptime(date_joined, '%m/%d/%Y, %H:%M:%S')) END AS date_joined,
           date_joined AS date_joined_raw
    FROM (SELECT *, 'topic' AS src FROM user_read UNION ALL SELECT *, 'stream' AS src FROM user_stream_read)
),
user_clean AS (SELECT * EXCLUDE (src) FROM user_all_clean WHERE src = 'topic'),
user_stream_clean AS (SELECT * EXCLUDE (src) FROM user_all_clean WHERE src = 'stream'),
user_grouped AS (
    SELECT ind, user_name, age, date_joined,
           CASE WHEN age < 25 THEN '18-24' WHEN age < 36 THEN '25-35' WHEN age < 51 THEN '36-50'
                WHEN age IS NOT NULL THEN '50+' END AS age_group,
           CAST(year(date_joined) AS INTEGER) AS year_joined
    FROM user_clean
),
pin_geo AS (
    SELECT p.* EXCLUDE (follower_count_raw), g.country, g.coordinates, g."timestamp", CAST(year(g."timestamp") AS INTEGER) AS post_year
    FROM pin_clean p JOIN geo_clean g ON p.ind = g.ind
),
pin_user AS (
    SELECT p.* EXCLUDE (follower_count_raw), u.user_name, u.age, u.date_joined, u.age_group, u.year_joined
    FROM pin_clean p JOIN user_grouped u ON p.ind = u.ind
)
