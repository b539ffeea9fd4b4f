-- uses: report_tests
WITH addresses AS (
    SELECT isp_id, isp_name, ip, hour(local_date_test) >= 18 AS at_peak, avg(either) AS rate
    FROM report_tests WHERE either IS NOT NULL GROUP BY ALL
)
SELECT peak.isp_id, peak.isp_name, count(*) AS number_ip,
       avg(peak.rate) AS peak_rate, avg(other.rate) AS off_peak_rate,
       peak_rate - off_peak_rate AS difference,
       sqrt(var_samp(peak.rate - other.rate) / count(*)) AS std_error
FROM addresses AS peak JOIN addresses AS other USING (ip)
WHERE peak.at_peak AND NOT other.at_peak
GROUP BY peak.isp_id, peak.isp_name
