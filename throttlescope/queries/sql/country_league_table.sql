-- uses: shaping_by_country
SELECT country_code, country_name,
       100 * up_or_down_shape_rate AS up_or_down_shape_pct,
       100 * up_shape_rate AS up_shape_pct,
       100 * down_shape_rate AS down_shape_pct,
       100 * up_speed_reduction_rate AS up_speed_reduction_pct,
       100 * down_speed_reduction_rate AS down_speed_reduction_pct,
       number_ip, number_tests
FROM shaping_by_country
WHERE number_ip > 50 AND number_tests > 100 AND country_code <> 'A1'
