-- uses: report_tests
WITH addresses AS (
    SELECT isp_id, year(date_test)::INT AS year, ip, count(*) AS n, avg(either) AS rate
    FROM report_tests WHERE allocated GROUP BY ALL
),
years AS (
    SELECT isp_id, year, count(*) AS number_ip, sum(n)::BIGINT AS number_tests,
           avg(rate) AS up_or_down_shape_rate
    FROM addresses GROUP BY ALL
)
SELECT years.*, earlier.up_or_down_shape_rate AS previous_rate
FROM years
LEFT JOIN years AS earlier ON earlier.isp_id = years.isp_id AND earlier.year = years.year - 1
