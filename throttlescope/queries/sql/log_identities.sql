-- uses: log_lines
WITH parts AS (
    SELECT *,
           regexp_extract(string_split(member_path, '/')[-1],
               '^(\d+\.\d+\.\d+\.\d+)_(\d{8}T\d\d:\d\d:\d\d)', ['address', 'stamp']) AS member,
           try_strptime(member['stamp'], '%Y%m%dT%H:%M:%S') AS moment,
           nullif(regexp_extract(string_split(archive_path, '/')[-1],
               '^[[:alnum:]]*Z-([[:alnum:]]+-[[:alnum:]]+)-probe', 1), '') AS server
    FROM log_lines
)
SELECT log_no, archive_path, member_path,
       CASE WHEN year(moment) >= 1 THEN member['address'] END AS ip,
       CASE WHEN year(moment) >= 1 THEN moment END AS date_test,
       server, ip IS NULL OR server IS NULL AS malformed
FROM parts
