-- uses: log_lines
WITH found AS (
    SELECT *,
           [l FOR l IN lines IF contains(l, 'upstream capacity')][1] AS up_line,
           [l FOR l IN lines IF contains(l, 'downstream capacity')][1] AS down_line,
           [l FOR l IN lines[:3] IF contains(l, 'sleep time resolution')][1] AS timer_line,
           [l FOR l IN lines[:3] IF contains(l, 'Client version')][1] AS version_line
    FROM log_lines WHERE status = 'ok'
),
numbers AS (
    SELECT *,
           try_cast(regexp_extract(up_line, '^upstream capacity: (\d+\.\d+) ', 1)
                    AS DECIMAL(10, 2)) AS up,
           try_cast(regexp_extract(down_line, '^downstream capacity: (\d+\.\d*) ', 1)
                    AS DECIMAL(10, 2)) AS down,
           try_cast(regexp_extract(timer_line, '^sleep time resolution: (\d+\.\d*|\.\d+) ', 1)
                    AS DECIMAL(4, 2)) AS timer,
           try_cast(regexp_extract(version_line, '^Client version: (\d+)', 1) AS INT) AS client,
           list_count([up, down, timer, client])
               < list_count([up_line, down_line, timer_line, version_line]) AS malformed
    FROM found
)
SELECT log_no, archive_path, member_path,
       if(malformed, NULL, up) AS upcapacity, if(malformed, NULL, down) AS downcapacity,
       if(malformed, NULL, timer) AS sleeptime, if(malformed, NULL, client) AS client_version,
       malformed
FROM numbers
