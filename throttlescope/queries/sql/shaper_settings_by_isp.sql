-- uses: report_tests
WITH shaped(isp_id, isp_name, ip, direction, burst, capacity, rate) AS (
    SELECT isp_id, isp_name, ip, 'up', meanupburstsize, upcapacity, upshapingrate
    FROM report_tests WHERE upshaper
    UNION ALL
    SELECT isp_id, isp_name, ip, 'down', meandownburstsize, downcapacity, downshapingrate
    FROM report_tests WHERE downshaper
),
addresses AS (
    SELECT isp_id, isp_name, direction, ip, avg(burst) AS mean_burst_kb,
           avg(8 * burst / capacity) AS mean_burst_seconds, avg(rate) AS mean_shaping_rate,
           count(*) AS n
    FROM shaped GROUP BY ALL
)
SELECT isp_id, isp_name, direction, avg(COLUMNS('mean_.*')),
       count(*) AS number_ip, sum(n)::BIGINT AS number_tests
FROM addresses
GROUP BY isp_id, isp_name, direction
