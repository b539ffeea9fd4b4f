WITH split AS (
    SELECT file_name, line_no, string_split(line, '|') AS f
    FROM whois_lines
    WHERE line NOT LIKE 'Error: %'
)
SELECT trim(f[2], ' ') AS ip,
       CASE WHEN regexp_full_match(f[1], ' *\d+ *')
            THEN try_cast(f[1] AS UINTEGER)::BIGINT END AS as_number,
       nullif(trim(f[3], ' '), '') AS country_code,
       CASE WHEN regexp_full_match(f[4], ' *\d{4}-\d\d-\d\d *') AND f[4] NOT LIKE '%0000-%'
            THEN try_cast(f[4] AS DATE) END AS alloc_date,
       nullif(trim(array_to_string(f[5:], '|'), ' '), '') AS as_name
FROM split
WHERE len(f) >= 5 AND regexp_full_match(f[2], ' *\d+(\.\d+){3} *')
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY file_name, as_number NULLS FIRST, line_no) = 1
