-- The graded history with country and local time.
-- uses: graded_tests, address_places
SELECT graded_tests.*, country_code, country_name, timezone,
       timezone(timezone, timezone('UTC', date_test)) AS local_date_test
FROM graded_tests JOIN address_places USING (ip)
