-- uses clean_feeds
SELECT * FROM geo_read
