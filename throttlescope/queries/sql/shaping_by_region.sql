-- uses: per_ip_stats, locate_city
SELECT country_code, region_code, region_name, avg(COLUMNS('.*_rate')),
       count(*) AS number_ip, sum(number_tests)::BIGINT AS number_tests,
       min(begin_date) AS begin_date, max(end_date) AS end_date
FROM per_ip_stats JOIN locate_city USING (ip)
GROUP BY country_code, region_code, region_name
