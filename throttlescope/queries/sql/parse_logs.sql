-- uses: log_verdicts, log_readings, log_identities
WITH tests AS (
    SELECT log_no, ip, date_test, server, client_version, sleeptime,
           u.shaper AS upshaper, u.min_burst AS minupburstsize, u.max_burst AS maxupburstsize,
           u.shaping_rate AS upshapingrate,
           d.shaper AS downshaper, d.min_burst AS mindownburstsize, d.max_burst AS maxdownburstsize,
           d.shaping_rate AS downshapingrate,
           u.median_rate AS upmedianrate, d.median_rate AS downmedianrate, upcapacity, downcapacity
    FROM (FROM log_identities WHERE NOT malformed)
    JOIN (FROM log_readings WHERE NOT malformed) USING (log_no)
    JOIN (FROM log_verdicts WHERE NOT malformed AND direction = 'up') AS u USING (log_no)
    JOIN (FROM log_verdicts WHERE NOT malformed AND direction = 'down') AS d USING (log_no)
)
SELECT archive_path, member_path,
       if(status = 'ok' AND ip IS NULL, 'malformed', status) AS status,
       ip IS NOT NULL AND (upshaper IS NULL OR downshaper IS NULL) AS unsupported,
       tests.* EXCLUDE (log_no)
FROM log_lines LEFT JOIN tests USING (log_no)
