-- The unquoted fields of each line of a lookup file whose quoting is sound; empty ones are null.
SELECT feed, line_no,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
       ) AS f
FROM feed_lines
WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
