-- uses: feed_fields
SELECT line_no, try_cast(f[1] AS BIGINT) AS zone_id, f[2] AS country_code, f[3] AS country_code_3,
       f[4] AS country_name,
       try_cast(f[5] AS DECIMAL(7, 4)) AS latitude, try_cast(f[6] AS DECIMAL(7, 4)) AS longitude,
       f[7] AS currency, f[8] AS timezone
FROM feed_fields
WHERE feed = 'time_zones' AND line_no NOT IN (1, 2) AND len(f) = 8
  AND regexp_full_match(f[1], '\d+') AND zone_id IS NOT NULL
  AND (f[5] IS NULL OR regexp_full_match(f[5], '-?[\d.]+') AND latitude IS NOT NULL)
  AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[\d.]+') AND longitude IS NOT NULL)
