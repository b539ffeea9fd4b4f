-- One row per report test and direction.
-- uses: report_tests
SELECT isp_id, unnest(['up', 'down']) AS direction, unnest([upshaper, downshaper]) AS shaped,
       unnest([upcapacity, downcapacity]) AS capacity
FROM report_tests
