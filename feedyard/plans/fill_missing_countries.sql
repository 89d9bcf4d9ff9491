-- Every located row without a country, with the nearest located row that has one.
WITH located AS (
    SELECT ind, country, coalesce(country, '') = '' AS is_missing, radians(latitude) AS lat, radians(longitude) AS lon
    FROM geo_source
    WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND NOT (latitude = 0 AND longitude = 0)
),
pairs AS (
    SELECT s.ind, k.country, k.ind AS neighbour_ind,
           CAST(round(2 * 6371000 * asin(least(1, sqrt(
               sin((k.lat - s.lat) / 2) ** 2 + cos(s.lat) * cos(k.lat) * sin((k.lon - s.lon) / 2) ** 2)))) AS BIGINT) AS distance_m
    FROM (SELECT * FROM located WHERE is_missing) s LEFT JOIN (SELECT * FROM located WHERE NOT is_missing) k ON true
)
SELECT ind, country, neighbour_ind, distance_m FROM pairs
QUALIFY row_number() OVER (PARTITION BY ind ORDER BY distance_m, neighbour_ind) = 1
