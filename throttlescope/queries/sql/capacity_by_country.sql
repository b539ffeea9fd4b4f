-- uses: report_tests
SELECT country_code, median(upcapacity::DOUBLE) AS median_upcapacity,
       median(downcapacity::DOUBLE) AS median_downcapacity,
       count(DISTINCT ip) AS number_ip, count(*) AS number_tests
FROM report_tests
WHERE country_code NOT IN ('A1', 'A2')
GROUP BY country_code
HAVING number_ip > 50 AND number_tests > 100
