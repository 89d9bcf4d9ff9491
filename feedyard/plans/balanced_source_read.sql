-- The rows of each source table in key order, cut into eight ranges.
SELECT feed, CAST(range_no AS INTEGER) AS range_no, min(k) AS first_key, max(k) AS last_key, count(*) AS source_rows
FROM (
    SELECT feed, k, ntile(8) OVER (PARTITION BY feed ORDER BY k) AS range_no
    FROM (SELECT 'pin' AS feed, "index" AS k FROM pin_source UNION ALL SELECT 'geo', ind FROM geo_source
          UNION ALL SELECT 'user', ind FROM user_source))
GROUP BY feed, range_no
