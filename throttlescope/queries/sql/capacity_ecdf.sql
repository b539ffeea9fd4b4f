-- uses: capacities
SELECT DISTINCT direction, capacity,
       count(*) OVER (PARTITION BY direction, capacity) AS n_tests,
       count(*) OVER rising AS n_at_most, cume_dist() OVER rising AS share
FROM capacities
WHERE capacity IS NOT NULL
WINDOW rising AS (PARTITION BY direction ORDER BY capacity)
