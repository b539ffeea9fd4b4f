-- uses: measure_values
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY v NULLS LAST) AS place,
           count(v) OVER (PARTITION BY measure) AS total
    FROM measure_values
)
SELECT measure, count(v) AS n, avg(v) AS mean, median(v) AS median,
       avg(v) FILTER (place > total // 5 AND place <= total - total // 5) AS trimmed_mean
FROM ranked
GROUP BY measure
