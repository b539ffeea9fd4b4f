-- uses: daily_shaping_rate
WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(test_date)), 1, 1),
        make_date(year(max(test_date)), 12, 31), INTERVAL 1 DAY))::DATE AS test_date
    FROM daily_shaping_rate
)
SELECT test_date, year(test_date)::INT AS year, month(test_date)::INT AS month,
       dayofyear(test_date)::INT AS day_of_year, dayofweek(test_date)::INT AS weekday,
       1 + count(*) FILTER (dayofweek(test_date) = 0)
           OVER (PARTITION BY year(test_date) ORDER BY test_date)::INT AS week,
       n_tests, up_shape_rate, down_shape_rate
FROM days LEFT JOIN daily_shaping_rate USING (test_date)
