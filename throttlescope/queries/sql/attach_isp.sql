SELECT test_id, as_number, country_code AS country_code_as, isp_id, isp_name,
       (date_test::DATE >= alloc_date) IS TRUE AS allocated
FROM probe_tests
JOIN ip_as USING (ip)
JOIN asn_map USING (as_number)
JOIN isp_names USING (isp_id)
