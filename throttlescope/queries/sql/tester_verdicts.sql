-- The verdict counts of each frequent tester and flag, also with ties broken.
-- uses: report_tests
WITH flags AS (
    SELECT ip, date_test, unnest(['up', 'down', 'either']) AS flag,
           unnest([upshaper, downshaper, upordownshaper]) AS verdict
    FROM report_tests
)
SELECT ip, flag, count(*) AS n_tests, max(date_test) AS last_test,
       count(*) FILTER (verdict) AS n_true, count(*) FILTER (NOT verdict) AS n_false,
       if(n_true = n_false AND n_true > 0, n_true + 1, n_true) AS moved_true,
       n_true + n_false - moved_true AS moved_false
FROM flags
GROUP BY ip, flag
HAVING count(*) >= 50
