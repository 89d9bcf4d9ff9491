-- Source posts at positions 1000 to 1099 (from 0) in key order.
SELECT position, "index", unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, category
FROM (SELECT row_number() OVER (ORDER BY "index") - 1 AS position, * FROM pin_source)
WHERE position >= 1000 AND position < 1100
