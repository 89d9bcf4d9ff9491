-- uses clean_feeds
SELECT ind, user_name, age, date_joined FROM user_clean
