WITH split AS (SELECT file_name, line_no, string_split(line, ',') AS fields FROM batch_lines),
numbered AS (
    SELECT file_name, line_no, len(fields) AS n_fields,
           unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM split
),
checked AS (
    SELECT *,
           place > 3 AND field = 'NULL' OR regexp_full_match(field, CASE
               WHEN place = 1 THEN '"\d+(\.\d+){3}"'
               WHEN place = 2 THEN '"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"'
               WHEN place = 3 THEN '"[[:alnum:]-]+"'
               WHEN place = 5 THEN '\d*\.\d*'
               WHEN place IN (6, 10) THEN '"(TRUE|FALSE)"'
               WHEN place = 16 THEN '\d+\.\d+'
               WHEN place = 17 THEN '\d+\.\d*'
               ELSE '\d+' END) AS good
    FROM numbered
)
SELECT file_name, line_no, n_fields = 17 AND bool_and(good) AS is_valid,
       CASE WHEN n_fields <> 17 THEN 'field_count'
            ELSE 'field_' || min(place) FILTER (NOT good) END AS reason
FROM checked
GROUP BY file_name, line_no, n_fields
