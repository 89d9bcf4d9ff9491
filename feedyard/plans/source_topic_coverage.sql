-- uses clean_feeds
SELECT feed, source_rows, landed_records, landed_keys, source_rows - landed_keys AS never_landed, unknown_keys, null_keys FROM (
    SELECT 'pin' AS feed, (SELECT count(*) FROM pin_source) AS source_rows, (SELECT count(*) FROM pin_clean) AS landed_records,
           (SELECT count(DISTINCT "index") FROM pin_source WHERE "index" IN (SELECT ind FROM pin_clean)) AS landed_keys,
           (SELECT count(DISTINCT ind) FROM pin_clean WHERE ind IS NOT NULL AND ind NOT IN (SELECT "index" FROM pin_source)) AS unknown_keys,
           (SELECT count(*) FROM pin_clean WHERE ind IS NULL) AS null_keys
    UNION ALL
    SELECT 'geo', (SELECT count(*) FROM geo_source), (SELECT count(*) FROM geo_clean),
           (SELECT count(DISTINCT ind) FROM geo_source WHERE ind IN (SELECT ind FROM geo_clean)),
           (SELECT count(DISTINCT ind) FROM geo_clean WHERE ind IS NOT NULL AND ind NOT IN (SELECT ind FROM geo_source)),
           (SELECT count(*) FROM geo_clean WHERE ind IS NULL)
    UNION ALL
    SELECT 'user', (SELECT count(*) FROM user_source), (SELECT count(*) FROM user_clean),
           (SELECT count(DISTINCT ind) FROM user_source WHERE ind IN (SELECT ind FROM user_clean)),
           (SELECT count(DISTINCT ind) FROM user_clean WHERE ind IS NOT NULL AND ind NOT IN (SELECT ind FROM user_source)),
           (SELECT count(*) FROM user_clean WHERE ind IS NULL))
