-- Each log with a number of its own, its lines and its triage status.
WITH cleaned AS (SELECT *, replace(log_text, chr(0), '') AS body FROM probe_logs)
SELECT row_number() OVER (ORDER BY archive_path, member_path, log_text) AS log_no,
       archive_path, member_path, string_split(body, chr(10)) AS lines,
       CASE WHEN body = '' THEN 'empty'
            WHEN body LIKE '%aborting due to high loss rate%' THEN 'high_loss'
            WHEN body NOT LIKE '%Upstream:%' THEN 'no_upstream'
            WHEN body NOT LIKE '%Downstream:%' THEN 'no_downstream'
            ELSE 'ok' END AS status
FROM cleaned
