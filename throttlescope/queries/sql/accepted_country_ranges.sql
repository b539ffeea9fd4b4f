-- uses: feed_fields
SELECT line_no, f[1] AS begin_ip, f[2] AS end_ip,
       try_cast(f[3] AS UINTEGER)::BIGINT AS begin_ip_num,
       try_cast(f[4] AS UINTEGER)::BIGINT AS end_ip_num,
       f[5] AS country_code, f[6] AS country_name
FROM feed_fields
WHERE feed = 'country_ranges' AND len(f) = 6
  AND regexp_full_match(f[3] || f[4], '\d+') AND begin_ip_num + end_ip_num IS NOT NULL
