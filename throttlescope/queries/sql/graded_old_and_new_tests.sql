-- The history and the tests of the CSV batches, each with its grade. New tests have no id.
-- uses: read_test_csv
SELECT *,
       CASE
           WHEN least(upcapacity, upmedianrate, upshapingrate) <= 5
             OR least(downcapacity, downmedianrate, downshapingrate) <= 10
             OR upcapacity <= upshapingrate OR downcapacity <= downshapingrate
             OR 2 * upmedianrate::BIGINT NOT BETWEEN upcapacity AND 4 * upcapacity
             OR 2 * downmedianrate::BIGINT NOT BETWEEN downcapacity AND 4 * downcapacity
             OR year(date_test) < 2009 THEN 2
           WHEN least(upcapacity, upmedianrate, upshapingrate) <= 20
             OR least(downcapacity, downmedianrate, downshapingrate) <= 35
             OR greatest(upcapacity, downcapacity) >= 300000
             OR 6 * upmedianrate::BIGINT NOT BETWEEN 4 * upcapacity AND 9 * upcapacity
             OR 6 * downmedianrate::BIGINT NOT BETWEEN 4 * downcapacity AND 9 * downcapacity THEN 1
       END AS data_quality
FROM (FROM probe_tests UNION ALL BY NAME FROM read_test_csv)
