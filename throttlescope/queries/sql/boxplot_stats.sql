-- uses: capacities
WITH points(series, unit, v) AS (
    SELECT direction || if(shaped, '_shaped', '_unshaped'), 100, (100 * capacity)::DOUBLE
    FROM capacities
    WHERE shaped IS NOT NULL AND capacity < if(direction = 'up', 10000, 100000)
    UNION ALL
    SELECT 'down_log', 1, ln(1 + capacity) FROM capacities
    WHERE direction = 'down' AND capacity IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY v) AS place,
           count(*) OVER (PARTITION BY series) AS total
    FROM points
),
boxes AS (
    SELECT series, median(v) AS middle,
           median(v) FILTER (place <= ceil(total / 2)) AS low,
           median(v) FILTER (place > total - ceil(total / 2)) AS high
    FROM ranked GROUP BY series
),
judged AS (
    SELECT *, v < low - 1.5 * (high - low) OR v > high + 1.5 * (high - low) AS outlier
    FROM points JOIN boxes USING (series)
)
SELECT series, count(*) AS n, min(v) FILTER (NOT outlier) / unit AS lower_whisker,
       low / unit AS lower_hinge, middle / unit AS median, high / unit AS upper_hinge,
       max(v) FILTER (NOT outlier) / unit AS upper_whisker, count(*) FILTER (outlier) AS n_outliers
FROM judged
GROUP BY series, unit, low, middle, high
