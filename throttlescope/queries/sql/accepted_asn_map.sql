SELECT try_cast(split_part(line, ',', 1) AS UINTEGER)::BIGINT AS isp_id,
       try_cast(split_part(line, ',', 2) AS UINTEGER)::BIGINT AS as_number
FROM feed_lines
WHERE feed = 'asn_map' AND regexp_matches(line, '^\d+,\d+(,|$)') AND isp_id + as_number IS NOT NULL
