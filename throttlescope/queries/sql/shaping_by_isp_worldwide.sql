-- uses: report_tests
WITH addresses AS (
    SELECT isp_id, isp_name, ip,
           avg(up) AS up_shape_rate, avg(down) AS down_shape_rate,
           avg(either) AS up_or_down_shape_rate,
           avg(up_loss) AS up_speed_reduction_rate, avg(down_loss) AS down_speed_reduction_rate,
           count(*) AS n, min(date_test) AS earliest, max(date_test) AS latest
    FROM report_tests
    WHERE allocated
    GROUP BY ALL
)
SELECT isp_id, isp_name, avg(COLUMNS('.*_rate')),
       count(*) AS number_ip, sum(n)::BIGINT AS number_tests,
       min(earliest)::DATE AS begin_date, max(latest)::DATE AS end_date
FROM addresses
GROUP BY isp_id, isp_name
