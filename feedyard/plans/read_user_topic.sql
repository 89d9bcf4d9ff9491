-- uses clean_feeds
SELECT * FROM user_read
