-- uses: validate_rows
WITH split AS (
    SELECT file_name, line_no, string_split(replace(line, '"', ''), ',') AS f
    FROM batch_lines JOIN validate_rows USING (file_name, line_no)
    WHERE is_valid
),
typed AS (
    SELECT file_name, line_no, f[1] AS ip,
           try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS date_test,
           f[3] AS server,
           try_cast(f[4] AS INT) AS client_version,
           try_cast(f[5] AS DECIMAL(4, 2)) AS sleeptime,
           try_cast(f[6] AS BOOLEAN) AS upshaper,
           try_cast(f[7] AS INT) AS minupburstsize,
           try_cast(f[8] AS INT) AS maxupburstsize,
           try_cast(f[9] AS INT) AS upshapingrate,
           try_cast(f[10] AS BOOLEAN) AS downshaper,
           try_cast(f[11] AS INT) AS mindownburstsize,
           try_cast(f[12] AS INT) AS maxdownburstsize,
           try_cast(f[13] AS INT) AS downshapingrate,
           try_cast(f[14] AS INT) AS upmedianrate,
           try_cast(f[15] AS INT) AS downmedianrate,
           try_cast(f[16] AS DECIMAL(10, 2)) AS upcapacity,
           try_cast(f[17] AS DECIMAL(10, 2)) AS downcapacity,
           len(list_filter(f[4:], lambda field: field <> 'NULL')) AS n_given
    FROM split
)
SELECT * EXCLUDE (n_given)
FROM typed
WHERE year(date_test) >= 1
  AND n_given = list_count([client_version, sleeptime, upshaper::INT, minupburstsize,
      maxupburstsize, upshapingrate, downshaper::INT, mindownburstsize, maxdownburstsize,
      downshapingrate, upmedianrate, downmedianrate, upcapacity, downcapacity])
