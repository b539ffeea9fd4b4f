-- uses: graded_old_and_new_tests
SELECT date_test::DATE AS test_date, count(*) AS n_tests,
       count(*) FILTER (data_quality = 1) AS n_doubtful,
       count(*) FILTER (data_quality = 2) AS n_absurd,
       avg(upshaper::INT) FILTER (data_quality IS NULL) AS up_shape_rate,
       avg(downshaper::INT) FILTER (data_quality IS NULL) AS down_shape_rate
FROM graded_old_and_new_tests
WHERE test_id IS NULL
GROUP BY test_date
