-- uses: graded_tests
SELECT test_id, data_quality FROM graded_tests
