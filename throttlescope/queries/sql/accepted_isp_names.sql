SELECT line_no, try_cast(split_part(line, ',', 1) AS UINTEGER)::BIGINT AS isp_id,
       nullif(split_part(line, ',', 2), '') AS isp_name
FROM feed_lines
WHERE feed = 'isp_names' AND regexp_matches(line, '^\d+,') AND isp_id IS NOT NULL
