-- uses: report_tests
SELECT downshaper, upshaper, count(test_id) AS n_tests,
       100 * count(test_id) / (SELECT nullif(count(*), 0) FROM report_tests) AS pct
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS v(downshaper, upshaper)
LEFT JOIN report_tests USING (downshaper, upshaper)
GROUP BY downshaper, upshaper
