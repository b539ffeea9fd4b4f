-- The country and time zone of every address.
-- uses: address_numbers
WITH zones AS (
    SELECT country_code, arg_min(timezone, zone_id) AS timezone
    FROM time_zones
    WHERE timezone IN (SELECT name FROM pg_timezone_names())
    GROUP BY country_code
),
matched AS (
    SELECT ip, country_code, country_name
    FROM address_numbers JOIN country_ranges ON ip_num BETWEEN begin_ip_num AND end_ip_num
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY end_ip_num - begin_ip_num, begin_ip_num) = 1
)
SELECT ip, in_history, ip_num, country_code, country_name, timezone
FROM address_numbers LEFT JOIN matched USING (ip) LEFT JOIN zones USING (country_code)
