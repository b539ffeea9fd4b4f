-- Each test once for every period and quality tier that it belongs to.
-- uses: located_tests
WITH periods AS (
    SELECT 'all_data' AS period, * FROM located_tests
    UNION ALL SELECT 'last_6_months', * FROM located_tests WHERE date_test >= '2015-01-20'
    UNION ALL SELECT 'last_3_months', * FROM located_tests WHERE date_test >= '2015-04-20'
)
SELECT 'NULL' AS tier, * FROM periods WHERE data_quality IS NULL
UNION ALL SELECT '1', * FROM periods WHERE data_quality IS DISTINCT FROM 2
UNION ALL SELECT '2', * FROM periods
