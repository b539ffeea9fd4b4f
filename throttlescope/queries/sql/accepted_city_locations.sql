-- uses: feed_fields
SELECT line_no, try_cast(f[1] AS INT) AS loc_id, f[2] AS country_code, f[3] AS region_code,
       f[4] AS city_name, f[5] AS postal_code,
       try_cast(f[6] AS DECIMAL(7, 4)) AS latitude, try_cast(f[7] AS DECIMAL(7, 4)) AS longitude,
       try_cast(f[8] AS INT) AS metro_code, f[9] AS area_code
FROM feed_fields
WHERE feed = 'city_locations' AND line_no NOT IN (1, 2) AND len(f) = 9
  AND regexp_full_match(f[1], '\d+') AND loc_id IS NOT NULL
  AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[\d.]+') AND latitude IS NOT NULL)
  AND (f[7] IS NULL OR regexp_full_match(f[7], '-?[\d.]+') AND longitude IS NOT NULL)
  AND (f[8] IS NULL OR regexp_full_match(f[8], '\d+') AND metro_code IS NOT NULL)
