-- The history after the CSV batches have been appended, leaving the new ids null.
-- uses: graded_old_and_new_tests, address_places
SELECT test_id, file_name, line_no, tests.* EXCLUDE (test_id, file_name, line_no),
       timezone(timezone, timezone('UTC', date_test)) AS local_date_test
FROM graded_old_and_new_tests AS tests JOIN address_places USING (ip)
