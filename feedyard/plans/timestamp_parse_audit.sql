-- uses clean_feeds
SELECT 'geo' AS feed, 'timestamp' AS field, count(*) AS records,
       count(*) FILTER (WHERE timestamp_raw IS NULL OR timestamp_raw = '') AS missing,
       count("timestamp") AS parsed,
       count(*) - count(*) FILTER (WHERE timestamp_raw IS NULL OR timestamp_raw = '') - count("timestamp") AS unparsed
FROM geo_clean
UNION ALL
SELECT 'user', 'date_joined', count(*),
       count(*) FILTER (WHERE date_joined_raw IS NULL OR date_joined_raw = ''),
       count(date_joined),
       count(*) - count(*) FILTER (WHERE date_joined_raw IS NULL OR date_joined_raw = '') - count(date_joined)
FROM user_clean
