-- uses: report_tests
WITH addresses AS (
    SELECT server, isp_id, ip, avg(either) AS rate
    FROM report_tests WHERE either IS NOT NULL GROUP BY ALL
)
SELECT server, count(*) AS number_ip, avg(rate) AS measured_rate, avg(usual) AS expected_rate,
       avg(rate - usual) AS bias
FROM addresses JOIN (SELECT isp_id, avg(rate) AS usual FROM addresses GROUP BY ALL) USING (isp_id)
GROUP BY server
