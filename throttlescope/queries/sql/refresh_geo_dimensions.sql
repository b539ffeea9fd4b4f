-- uses: read_country_ranges
WITH before AS (SELECT DISTINCT * FROM country_ranges WHERE begin_ip_num <= end_ip_num IS NOT NULL)
SELECT begin_ip_num, end_ip_num,
       CASE WHEN a.end_ip_num IS NULL THEN 'added'
            WHEN b.end_ip_num IS NULL THEN 'removed'
            WHEN a IS DISTINCT FROM b THEN 'changed'
            ELSE 'same' END AS change,
       a.country_code AS old_country_code, b.country_code AS new_country_code
FROM before AS a FULL JOIN read_country_ranges AS b USING (begin_ip_num, end_ip_num)
