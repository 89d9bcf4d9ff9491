-- uses clean_feeds
pin_now AS (SELECT * FROM pin_all_clean WHERE ind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ind ORDER BY landed_at DESC NULLS LAST, src = 'topic' DESC, topic_partition DESC, record_offset DESC) = 1),
geo_now AS (SELECT * FROM geo_all_clean WHERE ind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ind ORDER BY landed_at DESC NULLS LAST, src = 'topic' DESC, topic_partition DESC, record_offset DESC) = 1),
posts AS (SELECT p.poster_name, p.follower_count, p.category, g.country, g."timestamp" AS post_time
    FROM pin_now p LEFT JOIN geo_now g ON p.ind = g.ind WHERE p.poster_name IS NOT NULL),
most_posted AS (SELECT poster_name, list(category ORDER BY category) AS top_categories FROM (
        SELECT poster_name, category FROM posts WHERE category IS NOT NULL GROUP BY poster_name, category
        QUALIFY rank() OVER (PARTITION BY poster_name ORDER BY count(*) DESC) = 1) GROUP BY poster_name)
SELECT p.poster_name, count(*) AS posts, max(follower_count) AS follower_count, count(DISTINCT country) AS countries,
       coalesce(any_value(top_categories), []) AS top_categories,
       min(post_time) AS first_post_time, max(post_time) AS last_post_time
FROM posts p LEFT JOIN most_posted l ON p.poster_name = l.poster_name GROUP BY p.poster_name
