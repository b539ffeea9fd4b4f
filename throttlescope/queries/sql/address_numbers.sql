-- Every address of the history and of the CSV batches, with its number.
-- uses: read_test_csv
WITH addresses AS (
    SELECT ip, bool_or(in_history) AS in_history,
           try_cast(string_split(ip, '.') AS BIGINT[]) AS o
    FROM (SELECT ip, true AS in_history FROM probe_tests
          UNION ALL SELECT ip, false FROM read_test_csv)
    GROUP BY ip
)
SELECT ip, in_history,
       CASE WHEN regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}') AND list_max(o) <= 255
            THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS ip_num
FROM addresses
