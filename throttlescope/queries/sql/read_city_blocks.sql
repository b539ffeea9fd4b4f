-- uses: accepted_city_blocks
SELECT * EXCLUDE (line_no)
FROM accepted_city_blocks
QUALIFY line_no = min(line_no) OVER (PARTITION BY begin_ip_num)
