-- uses: measure_values
SELECT measure, unnest(range(11))::INT AS decile,
       unnest(quantile_cont(v, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS value
FROM measure_values
GROUP BY measure
