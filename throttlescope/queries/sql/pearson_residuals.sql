-- uses: shaping_crosstab
SELECT upshaper, downshaper, n_tests AS observed,
       sum(n_tests) OVER (PARTITION BY upshaper) * sum(n_tests) OVER (PARTITION BY downshaper)
           / nullif(sum(n_tests) OVER (), 0) AS expected,
       (observed - expected) / sqrt(nullif(expected, 0)) AS residual
FROM shaping_crosstab
