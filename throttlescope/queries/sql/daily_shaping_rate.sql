-- uses: report_tests
SELECT date_test::DATE AS test_date, count(*) AS n_tests,
       avg(up) AS up_shape_rate, avg(down) AS down_shape_rate
FROM report_tests
GROUP BY test_date
