-- One row per report test and measure, and a null for each measure so that none is absent.
-- uses: report_tests
SELECT isp_id, unnest(['up_capacity', 'down_capacity', 'up_burst', 'down_burst']) AS measure,
       unnest([upcapacity::DOUBLE, downcapacity::DOUBLE, meanupburstsize, meandownburstsize]) AS v
FROM (FROM report_tests UNION ALL BY NAME SELECT NULL AS isp_id)
