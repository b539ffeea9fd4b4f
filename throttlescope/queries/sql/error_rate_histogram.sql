-- uses: ip_error_rates
WITH bins AS (
    SELECT flag, unnest(range(1, 11))::INT AS bin
    FROM (VALUES ('up'), ('down'), ('either')) AS f(flag)
)
SELECT flag, bin, (bin - 1) / 20 AS bin_low, bin / 20 AS bin_high,
       count(error_rate) FILTER (
           20 * least(n_true, n_false) <= bin * (n_true + n_false)
           AND (20 * least(n_true, n_false) > (bin - 1) * (n_true + n_false) OR bin = 1)) AS n_ips
FROM bins LEFT JOIN ip_error_rates USING (flag)
GROUP BY flag, bin
