-- uses: graded_tests, shaping_by_isp, read_asn_map, read_isp_names
WITH addresses AS (
    SELECT isp_id, country_code, ip, count(*) AS n, avg(either) AS rate
    FROM graded_tests
    JOIN ip_as USING (ip)
    JOIN read_asn_map USING (as_number)
    JOIN read_isp_names USING (isp_id)
    WHERE data_quality IS NULL AND date_test::DATE >= alloc_date
    GROUP BY ALL
),
remapped AS (
    SELECT isp_id, country_code, count(*) AS ips, sum(n)::BIGINT AS tests, avg(rate) AS rate
    FROM addresses GROUP BY ALL
)
SELECT coalesce(a.isp_id, b.isp_id) AS isp_id,
       coalesce(a.country_code, b.country_code) AS country_code,
       coalesce(a.number_ip, 0) AS old_ips, coalesce(b.ips, 0) AS new_ips,
       coalesce(a.number_tests, 0) AS old_tests, coalesce(b.tests, 0) AS new_tests,
       a.up_or_down_shape_rate AS old_rate, b.rate AS new_rate
FROM shaping_by_isp AS a
FULL JOIN remapped AS b
    ON a.isp_id = b.isp_id AND a.country_code IS NOT DISTINCT FROM b.country_code
