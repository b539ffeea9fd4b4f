-- uses: report_tests
WITH wide AS (
    SELECT isp_name, avg(up) AS upshaper, avg(down) AS downshaper,
           avg(COLUMNS('(up|down)(capacity|shapingrate)|mean(up|down)burstsize'))
    FROM report_tests GROUP BY isp_name
),
means AS (
    UNPIVOT (FROM wide WHERE COLUMNS(*) IS NOT NULL)
    ON COLUMNS(* EXCLUDE (isp_name)) INTO NAME feature VALUE mean
)
SELECT *, (mean - avg(mean) OVER peers) / nullif(stddev_samp(mean) OVER peers, 0) AS z_score
FROM means
WINDOW peers AS (PARTITION BY feature)
