-- uses clean_feeds
SELECT ind, pin_rows, geo_rows, user_rows, pin_rows * geo_rows AS geo_join_rows, pin_rows * user_rows AS user_join_rows FROM (
    SELECT p.ind, p.n AS pin_rows, coalesce(g.n, 0) AS geo_rows, coalesce(u.n, 0) AS user_rows
    FROM (SELECT ind, count(*) AS n FROM pin_clean WHERE ind IS NOT NULL GROUP BY ind) p
    LEFT JOIN (SELECT ind, count(*) AS n FROM geo_clean GROUP BY ind) g ON p.ind = g.ind
    LEFT JOIN (SELECT ind, count(*) AS n FROM user_clean GROUP BY ind) u ON p.ind = u.ind)
WHERE pin_rows * geo_rows > 1 OR pin_rows * user_rows > 1
