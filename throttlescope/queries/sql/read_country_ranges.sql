-- uses: accepted_country_ranges
SELECT * EXCLUDE (line_no)
FROM accepted_country_ranges
QUALIFY line_no = min(line_no) OVER (PARTITION BY begin_ip_num, end_ip_num)
