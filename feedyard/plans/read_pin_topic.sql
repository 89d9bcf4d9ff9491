-- uses clean_feeds
SELECT * FROM pin_read
