-- uses clean_feeds
SELECT 'category_counts_by_country' AS report, count(*) AS row_count
FROM (SELECT DISTINCT country, category FROM pin_geo)
UNION ALL
SELECT 'category_maxima_by_country', count(*) FROM (SELECT DISTINCT country FROM pin_geo)
UNION ALL
SELECT 'top_category_by_country', count(*) FROM (
    SELECT count(category) AS n, max(count(category)) OVER (PARTITION BY country) AS best
    FROM pin_geo GROUP BY country, category) WHERE n = best
UNION ALL
SELECT 'category_counts_by_year', count(*) FROM (SELECT DISTINCT post_year, category FROM pin_geo)
UNION ALL
SELECT 'top_category_by_year', count(*) FROM (
    SELECT count(category) AS n, max(count(category)) OVER (PARTITION BY post_year) AS best
    FROM pin_geo GROUP BY post_year, category) WHERE n = best
UNION ALL
SELECT 'poster_followers_by_country', count(*) FROM (SELECT DISTINCT country, poster_name FROM pin_geo)
UNION ALL
SELECT 'top_poster_by_country', count(*) FROM (
    SELECT max(follower_count) AS f, max(max(follower_count)) OVER (PARTITION BY country) AS best
    FROM pin_geo GROUP BY country, poster_name) WHERE f = best
UNION ALL
SELECT 'top_poster_overall', least(count(*), 1) FROM (SELECT DISTINCT country, poster_name FROM pin_geo)
UNION ALL
SELECT 'category_counts_by_age_group', count(*) FROM (SELECT DISTINCT age_group, category FROM pin_user)
UNION ALL
SELECT 'top_category_by_age_group', count(*) FROM (
    SELECT count(category) AS n, max(count(category)) OVER (PARTITION BY age_group) AS best
    FROM pin_user GROUP BY age_group, category) WHERE n = best
UNION ALL
SELECT 'median_followers_by_age_group', count(*) FROM (SELECT DISTINCT age_group FROM pin_user)
UNION ALL
SELECT 'users_joined_by_year', count(*) FROM (SELECT DISTINCT year_joined FROM user_grouped)
UNION ALL
SELECT 'median_followers_by_join_year', count(*) FROM (SELECT DISTINCT year_joined FROM pin_user)
UNION ALL
SELECT 'median_followers_by_age_group_and_join_year', count(*)
FROM (SELECT DISTINCT age_group, year_joined FROM pin_user)
