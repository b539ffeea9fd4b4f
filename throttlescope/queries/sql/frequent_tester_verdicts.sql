-- uses: report_tests
SELECT test_id, ip, date_test, upshaper, downshaper
FROM report_tests
QUALIFY count(*) OVER (PARTITION BY ip) >= 50
