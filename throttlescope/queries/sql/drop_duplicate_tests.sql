SELECT min(test_id) AS test_id, * EXCLUDE (test_id), count(*) AS n_copies
FROM probe_tests
GROUP BY ALL
