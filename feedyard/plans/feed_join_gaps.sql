-- uses clean_feeds
SELECT ind, ind IN (SELECT ind FROM geo_clean WHERE ind IS NOT NULL) AS has_geo,
       ind IN (SELECT ind FROM user_clean WHERE ind IS NOT NULL) AS has_user
FROM (SELECT DISTINCT ind FROM pin_clean WHERE ind IS NOT NULL)
WHERE NOT (ind IN (SELECT ind FROM geo_clean WHERE ind IS NOT NULL) AND ind IN (SELECT ind FROM user_clean WHERE ind IS NOT NULL))
