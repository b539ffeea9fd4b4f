-- uses: report_tests
SELECT ip, count(*) FILTER (upordownshaper) AS n_shaped,
       count(*) FILTER (NOT upordownshaper) AS n_unshaped,
       avg(upcapacity) AS mean_upcapacity, avg(downcapacity) AS mean_downcapacity,
       avg(client_version) AS mean_client_version, avg(sleeptime) AS mean_sleeptime,
       country_code, isp_name
FROM report_tests
GROUP BY ip, country_code, isp_name
