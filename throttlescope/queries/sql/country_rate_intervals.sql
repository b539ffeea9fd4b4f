-- uses: per_ip_stats, locate_country
SELECT country_code, count(*) AS number_ip, avg(up_or_down_shape_rate) AS shape_rate,
       sqrt(var_samp(up_or_down_shape_rate) / count(*)) AS std_error,
       CASE WHEN number_ip > 1 THEN greatest(shape_rate - 1.959963984540054 * std_error, 0) END AS ci_low,
       CASE WHEN number_ip > 1 THEN least(shape_rate + 1.959963984540054 * std_error, 1) END AS ci_high
FROM per_ip_stats JOIN locate_country USING (ip)
WHERE up_or_down_shape_rate IS NOT NULL
GROUP BY country_code
