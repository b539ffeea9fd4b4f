-- uses: graded_tests
SELECT ip, avg(up) AS up_shape_rate, avg(down) AS down_shape_rate,
       avg(either) AS up_or_down_shape_rate,
       avg(up_loss) AS up_speed_reduction_rate, avg(down_loss) AS down_speed_reduction_rate,
       count(*) AS number_tests,
       min(date_test)::DATE AS begin_date, max(date_test)::DATE AS end_date
FROM graded_tests
WHERE data_quality IS NULL
GROUP BY ip
