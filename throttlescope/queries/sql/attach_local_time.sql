-- uses: located_tests
SELECT test_id, country_code, timezone, local_date_test FROM located_tests
