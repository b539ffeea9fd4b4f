-- uses: accepted_isp_names
SELECT * EXCLUDE (line_no)
FROM accepted_isp_names
QUALIFY line_no = min(line_no) OVER (PARTITION BY isp_id)
