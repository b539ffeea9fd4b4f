-- uses: feed_fields
SELECT line_no,
       try_cast(f[1] AS UINTEGER)::BIGINT AS begin_ip_num,
       try_cast(f[2] AS UINTEGER)::BIGINT AS end_ip_num,
       try_cast(f[3] AS INT) AS loc_id
FROM feed_fields
WHERE feed = 'city_blocks' AND line_no NOT IN (1, 2) AND len(f) = 3
  AND regexp_full_match(f[1] || f[2] || f[3], '\d+')
  AND begin_ip_num + end_ip_num + loc_id IS NOT NULL
