-- uses clean_feeds
pin_now AS (SELECT * FROM pin_all_clean WHERE ind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ind ORDER BY landed_at DESC NULLS LAST, src = 'topic' DESC, topic_partition DESC, record_offset DESC) = 1),
geo_now AS (SELECT * FROM geo_all_clean WHERE ind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ind ORDER BY landed_at DESC NULLS LAST, src = 'topic' DESC, topic_partition DESC, record_offset DESC) = 1),
user_now AS (SELECT * FROM user_all_clean WHERE ind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ind ORDER BY landed_at DESC NULLS LAST, src = 'topic' DESC, topic_partition DESC, record_offset DESC) = 1)
SELECT p.ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, image_src,
       save_location, category, country, coordinates, "timestamp" AS post_time, user_name, age, date_joined,
       p.landed_at AS delivered_at
FROM pin_now p LEFT JOIN geo_now g ON p.ind = g.ind LEFT JOIN user_now u ON p.ind = u.ind
