-- uses: feed_fields
SELECT line_no, f[1] AS country_code, f[2] AS region_code, f[3] AS region_name
FROM feed_fields
WHERE feed = 'regions' AND len(f) = 3 AND f[1] || f[2] IS NOT NULL
