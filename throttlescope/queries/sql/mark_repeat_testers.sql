-- uses: graded_tests
SELECT test_id, ip, count(*) OVER address AS ip_tests,
       coalesce(data_quality, CASE WHEN count(*) OVER address >= 3 THEN 0 END) AS data_quality
FROM graded_tests
WINDOW address AS (PARTITION BY ip)
