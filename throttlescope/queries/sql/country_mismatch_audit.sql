-- uses: locate_country
SELECT place.country_code, ip_as.country_code AS country_code_as,
       CASE place.country_code = ip_as.country_code
           WHEN true THEN 'same' WHEN false THEN 'different' ELSE 'unknown' END AS agreement,
       count(DISTINCT ip) AS n_ips, count(*) AS n_tests
FROM probe_tests JOIN locate_country AS place USING (ip) LEFT JOIN ip_as USING (ip)
GROUP BY ALL
