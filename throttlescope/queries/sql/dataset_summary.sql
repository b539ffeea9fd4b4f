-- uses: report_tests
SELECT min(date_test) AS first_test, max(date_test) AS last_test, count(*) AS n_tests,
       count(DISTINCT ip) AS n_ips, count(DISTINCT country_name) AS n_countries,
       count(DISTINCT isp_name) AS n_isps, count(DISTINCT server) AS n_servers
FROM report_tests
