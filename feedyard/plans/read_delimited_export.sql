-- The source user table as text: digits for numbers, wire format for times.  Delimited text
-- has no separate mark for an empty name, so '' comes back as NULL.
SELECT CAST(ind AS VARCHAR) AS ind, nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name, CAST(age AS VARCHAR) AS age,
       strftime(date_joined, '%m/%d/%Y, %H:%M:%S') AS date_joined
FROM user_source
