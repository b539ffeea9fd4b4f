-- uses: shaping_by_isp
SELECT country_code, isp_id, isp_name,
       100 * up_or_down_shape_rate AS up_or_down_shape_pct,
       100 * up_shape_rate AS up_shape_pct,
       100 * down_shape_rate AS down_shape_pct,
       100 * up_speed_reduction_rate AS up_speed_reduction_pct,
       100 * down_speed_reduction_rate AS down_speed_reduction_pct,
       number_ip, number_tests,
       row_number() OVER (
           PARTITION BY country_code
           ORDER BY round(up_or_down_shape_pct, 6) NULLS FIRST, isp_name NULLS FIRST, isp_id
       )::INT AS position,
       (round(up_or_down_shape_pct, 6) > 30) IS TRUE AS likely_shaping
FROM shaping_by_isp
WHERE number_ip > 20 AND number_tests > 50 AND country_code <> 'A1'
