-- uses: per_ip_stats, locate_country
SELECT country_code, min(country_name) AS country_name, avg(COLUMNS('.*_rate')),
       count(*) AS number_ip, sum(number_tests)::BIGINT AS number_tests,
       min(begin_date) AS begin_date, max(end_date) AS end_date
FROM per_ip_stats JOIN locate_country USING (ip)
WHERE ip IN (SELECT ip FROM probe_tests GROUP BY ip HAVING count(*) >= 3)
GROUP BY country_code
