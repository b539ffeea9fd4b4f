-- uses: ip_error_rates
SELECT flag, count(ip) AS n_frequent_ips, count(error_rate) AS n_rated,
       avg(error_rate) AS mean_error_rate,
       mean_error_rate - 1.959963984540054 * stddev_samp(error_rate) / sqrt(n_rated) AS ci_low,
       2 * mean_error_rate - ci_low AS ci_high
FROM (VALUES ('up'), ('down'), ('either')) AS flags(flag) LEFT JOIN ip_error_rates USING (flag)
GROUP BY flag
