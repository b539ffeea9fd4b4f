-- uses: read_test_csv
SELECT ip FROM read_test_csv EXCEPT SELECT ip FROM probe_tests
