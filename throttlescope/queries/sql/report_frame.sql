-- uses: report_tests
SELECT test_id, ip, date_test, local_date_test, country_code, isp_id, isp_name,
       upordownshaper, meanupburstsize, meandownburstsize
FROM report_tests
