-- uses: report_tests
SELECT hour(local_date_test)::INT AS local_hour, count(*) AS n_tests,
       avg(upordownshaper::INT) AS up_or_down_shape_rate,
       avg(up) AS up_shape_rate, avg(down) AS down_shape_rate
FROM report_tests
WHERE local_date_test IS NOT NULL
GROUP BY local_hour
