-- uses clean_feeds
SELECT ind, country, coordinates, "timestamp" FROM geo_clean
