-- uses: accepted_city_locations
SELECT * EXCLUDE (line_no)
FROM accepted_city_locations
QUALIFY line_no = min(line_no) OVER (PARTITION BY loc_id)
