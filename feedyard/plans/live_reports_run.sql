-- uses clean_feeds
users AS (
    SELECT ind, CASE WHEN age < 25 THEN '18-24' WHEN age < 36 THEN '25-35' WHEN age < 51 THEN '36-50'
                     WHEN age IS NOT NULL THEN '50+' END AS age_group, CAST(year(date_joined) AS INTEGER) AS "year"
    FROM user_stream_clean
),
placed AS (SELECT p.category, p.poster_name, p.follower_count, g.country, CAST(year(g."timestamp") AS INTEGER) AS "year"
    FROM pin_stream_clean p JOIN geo_stream_clean g ON p.ind = g.ind),
owned AS (SELECT p.category, p.follower_count, u.age_group, u."year"
    FROM pin_stream_clean p JOIN users u ON p.ind = u.ind),
counted AS (
    SELECT 1 AS question, country, NULL::INTEGER AS "year", NULL::VARCHAR AS age_group, category, count(category) AS n FROM placed GROUP BY ALL
    UNION ALL SELECT 2, NULL, "year", NULL, category, count(category) FROM placed GROUP BY ALL
    UNION ALL SELECT 4, NULL, NULL, age_group, category, count(category) FROM owned GROUP BY ALL
),
answers AS (
    SELECT question, country, "year", age_group, category, NULL::VARCHAR AS poster_name, n AS "value" FROM counted
    QUALIFY rank() OVER (PARTITION BY question, country, "year", age_group ORDER BY n DESC) = 1
    UNION ALL
    SELECT 3, country, NULL, NULL, NULL, poster_name, max(follower_count) FROM placed WHERE follower_count IS NOT NULL GROUP BY country, poster_name
    QUALIFY rank() OVER (PARTITION BY country ORDER BY max(follower_count) DESC) = 1
    UNION ALL
    SELECT 5, NULL, NULL, age_group, NULL, NULL, quantile_disc(follower_count, 0.5) FROM owned GROUP BY age_group
    UNION ALL
    SELECT 6, NULL, "year", NULL, NULL, NULL, count(ind) FROM users GROUP BY "year"
    UNION ALL
    SELECT 7, NULL, "year", NULL, NULL, NULL, quantile_disc(follower_count, 0.5) FROM owned GROUP BY "year"
    UNION ALL
    SELECT 8, NULL, "year", age_group, NULL, NULL, quantile_disc(follower_count, 0.5) FROM owned GROUP BY age_group, "year"
)
SELECT question, country, "year", age_group, category, poster_name, "value" FROM answers
