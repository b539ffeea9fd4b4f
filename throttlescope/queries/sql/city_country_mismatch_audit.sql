-- uses: locate_city
SELECT place.country_code, city.country_code AS country_code_city,
       CASE place.country_code = city.country_code
           WHEN true THEN 'same' WHEN false THEN 'different' ELSE 'unknown' END AS agreement,
       count(DISTINCT ip) AS n_ips, count(*) AS n_tests
FROM probe_tests
JOIN locate_city AS place USING (ip)
LEFT JOIN read_city_locations AS city USING (loc_id)
GROUP BY ALL
