-- uses clean_feeds
pin_now AS (SELECT * FROM pin_all_clean WHERE ind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ind ORDER BY landed_at DESC NULLS LAST, src = 'topic' DESC, topic_partition DESC, record_offset DESC) = 1),
tagged AS (SELECT DISTINCT ind, trim(tag, ' ') AS tag FROM (SELECT ind, unnest(string_split(tag_list, ',')) AS tag FROM pin_now)
           WHERE trim(tag, ' ') <> ''),
sizes AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag),
shared AS (SELECT a.tag, b.tag AS related_tag, count(*) AS posts_together
           FROM tagged a JOIN tagged b ON a.ind = b.ind AND a.tag <> b.tag GROUP BY ALL)
SELECT s.tag, related_tag, x.n AS tag_posts, posts_together,
       posts_together / (x.n + y.n - posts_together) AS similarity
FROM shared s JOIN sizes x ON s.tag = x.tag JOIN sizes y ON s.related_tag = y.tag
QUALIFY rank() OVER (PARTITION BY s.tag ORDER BY similarity DESC) <= 10
