WITH written AS (
    SELECT * REPLACE (
        '"' || replace(ip, '"', '""') || '"' AS ip,
        strftime(date_test, '"%Y-%m-%d %H:%M:%S"') AS date_test,
        '"' || replace(server, '"', '""') || '"' AS server,
        '"' || upper(upshaper::TEXT) || '"' AS upshaper,
        '"' || upper(downshaper::TEXT) || '"' AS downshaper)
    FROM probe_tests
),
texts AS (SELECT test_id, coalesce(COLUMNS(* EXCLUDE (test_id))::TEXT, 'NULL') FROM written)
SELECT test_id, concat_ws(',', *COLUMNS(* EXCLUDE (test_id))) AS line FROM texts
