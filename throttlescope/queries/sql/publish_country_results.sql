-- uses: tests_by_cell
WITH addresses AS (
    SELECT period, tier, country_code, country_name, ip,
           avg(up) AS up_shape_rate, avg(down) AS down_shape_rate,
           avg(either) AS up_or_down_shape_rate,
           avg(up_loss) AS up_speed_reduction_rate, avg(down_loss) AS down_speed_reduction_rate,
           count(*) AS n, min(date_test) AS earliest, max(date_test) AS latest
    FROM tests_by_cell
    GROUP BY ALL
)
SELECT period, tier, country_code, min(country_name) AS country_name, avg(COLUMNS('.*_rate')),
       count(*) AS number_ip, sum(n)::BIGINT AS number_tests,
       min(earliest)::DATE AS begin_date, max(latest)::DATE AS end_date
FROM addresses
GROUP BY period, tier, country_code
