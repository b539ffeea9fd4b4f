-- uses: log_lines
WITH sides AS (
    SELECT *, unnest(['up', 'down']) AS direction, unnest(['Upstream:', 'Downstream:']) AS label
    FROM log_lines WHERE status = 'ok'
),
found AS (
    SELECT *, list_position([contains(l, label) FOR l IN lines], true) AS place FROM sides
),
kinds AS (
    SELECT *, lines[place] AS line, coalesce(lines[place + 1], '') AS next_line,
           CASE WHEN contains(line, 'No shaper detected') THEN false
                WHEN regexp_matches(line, '^' || label || ' Burst size: \d+(-\d+)? ') THEN true
           END AS verdict
    FROM found
),
numbers AS (
    SELECT *,
           CASE WHEN verdict THEN try_cast(regexp_extract_all(
               regexp_extract(line, '^\w+: Burst size: [\d-]+ [Kk][Bb]; Shaping rate: \d+ '), '\d+'
           ) AS INT[]) END AS n,
           CASE WHEN NOT verdict THEN try_cast(
               regexp_extract(next_line, '^Median received rate: (\d+) ', 1) AS INT) END AS median,
           CASE WHEN verdict THEN len(n) = 0 OR list_count(n) < len(n)
                WHEN NOT verdict THEN contains(next_line, 'Median received rate') AND median IS NULL
                ELSE false END AS malformed
    FROM kinds
)
SELECT log_no, archive_path, member_path, direction,
       if(malformed, NULL, verdict) AS shaper,
       if(malformed, NULL, n[1]) AS min_burst,
       if(malformed, NULL, n[-2]) AS max_burst,
       if(malformed, NULL, n[-1]) AS shaping_rate,
       median AS median_rate, malformed
FROM numbers
