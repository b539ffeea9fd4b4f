-- uses: address_places, read_country_ranges
WITH second_match AS (
    SELECT ip, true AS matched, ranges.country_code AS new_code, ranges.country_name AS new_name
    FROM address_places
    JOIN read_country_ranges AS ranges ON ip_num BETWEEN begin_ip_num AND end_ip_num
    WHERE NOT in_history OR address_places.country_code IS NULL
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY end_ip_num - begin_ip_num, begin_ip_num) = 1
)
SELECT ip,
       CASE WHEN matched THEN new_code WHEN in_history THEN old.country_code END AS country_code,
       CASE WHEN matched THEN new_name WHEN in_history THEN old.country_name END AS country_name,
       CASE WHEN in_history THEN 1 ELSE 2 END AS first_run,
       CASE WHEN in_history AND old.country_code IS NOT NULL THEN 1
            WHEN new_code IS NOT NULL THEN 2 END AS located_run
FROM address_places AS old LEFT JOIN second_match USING (ip)
