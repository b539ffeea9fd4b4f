-- uses: report_tests
WITH weeks AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(date_test)), max(date_test), INTERVAL 7 DAY))::DATE AS week_start
    FROM report_tests
)
SELECT week_start, count(test_id) AS n_tests
FROM weeks LEFT JOIN report_tests ON date_trunc('week', date_test) = week_start
GROUP BY week_start
