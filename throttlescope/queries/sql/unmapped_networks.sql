-- uses: attach_isp
SELECT CASE WHEN ip NOT IN (SELECT ip FROM ip_as) THEN 'no_lookup'
            WHEN as_number IS NULL THEN 'no_network'
            WHEN as_number NOT IN (SELECT as_number FROM asn_map) THEN 'no_isp'
            ELSE 'no_isp_row' END AS reason,
       as_number, count(DISTINCT ip) AS n_ips, count(*) AS n_tests, max(date_test) AS last_test
FROM probe_tests LEFT JOIN ip_as USING (ip)
WHERE test_id NOT IN (SELECT test_id FROM attach_isp)
GROUP BY 1, 2
