-- uses: capacities
SELECT direction, shaped, count(capacity) AS n,
       avg(capacity) AS mean_capacity, median(capacity::DOUBLE) AS median_capacity
FROM (VALUES ('up', true), ('up', false), ('down', true), ('down', false)) AS v(direction, shaped)
LEFT JOIN capacities USING (direction, shaped)
GROUP BY direction, shaped
