-- uses clean_feeds
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, image_src, save_location, category, landed_at
FROM pin_clean WHERE ind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ind ORDER BY landed_at DESC, topic_partition DESC, record_offset DESC) = 1
