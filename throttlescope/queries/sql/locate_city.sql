-- uses: locate_country, read_city_blocks, read_city_locations, read_regions
WITH blocks AS (
    SELECT ip, loc_id
    FROM locate_country JOIN read_city_blocks ON ip_num BETWEEN begin_ip_num AND end_ip_num
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY end_ip_num - begin_ip_num, begin_ip_num) = 1
)
SELECT ip, country_code, loc_id, city_name, region_code, region_name
FROM locate_country
LEFT JOIN blocks USING (ip)
LEFT JOIN (SELECT loc_id, city_name, region_code FROM read_city_locations) USING (loc_id)
LEFT JOIN read_regions USING (country_code, region_code)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY line_no) = 1
