-- uses: country_league_table, confusion_matrix
WITH measured AS (
    SELECT country_code, unnest(['up', 'down', 'either']) AS flag,
           unnest([up_shape_pct, down_shape_pct, up_or_down_shape_pct]) AS measured_pct
    FROM country_league_table
)
SELECT measured.*, 100 * correction AS correction_pct,
       measured_pct + 100 * correction AS corrected_pct
FROM measured JOIN confusion_matrix USING (flag)
