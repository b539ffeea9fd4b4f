-- uses: capacities
WITH extents(direction, extent, top) AS (
    SELECT direction, 'full', max(capacity) FROM capacities WHERE capacity IS NOT NULL GROUP BY 1
    UNION ALL VALUES ('up', 'zoom', 20000), ('down', 'zoom', 120000)
),
bins AS (SELECT *, unnest(range(1, 30))::INT AS bin FROM extents)
SELECT direction, extent, bin, top * (bin - 1) / 29 AS bin_low, top * bin / 29 AS bin_high,
       count(*) FILTER (29 * capacity > top * (bin - 1) AND 29 * capacity <= top * bin
                        AND (extent = 'full' OR capacity < top)) AS n_tests
FROM bins LEFT JOIN capacities USING (direction)
GROUP BY direction, extent, bin, top
