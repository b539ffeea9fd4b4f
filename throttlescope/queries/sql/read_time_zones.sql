-- uses: accepted_time_zones
SELECT * EXCLUDE (line_no)
FROM accepted_time_zones
QUALIFY line_no = min(line_no) OVER (PARTITION BY zone_id)
