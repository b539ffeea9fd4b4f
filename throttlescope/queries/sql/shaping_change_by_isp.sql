-- uses: report_tests
WITH addresses AS (
    SELECT isp_id, ip, date_trunc('month', date_test)::DATE AS tested, avg(either) AS rate
    FROM report_tests WHERE allocated AND either IS NOT NULL GROUP BY ALL
),
splits AS (
    SELECT isp_id, month,
           count(*) FILTER (tested < month) AS n_before, count(*) FILTER (tested >= month) AS n_after,
           avg(rate) FILTER (tested < month) AS rate_before,
           avg(rate) FILTER (tested >= month) AS rate_after,
           avg(rate) * (1 - avg(rate)) AS variance
    FROM addresses JOIN (SELECT DISTINCT isp_id, tested AS month FROM addresses) USING (isp_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (variance),
       CASE WHEN variance = 0 THEN 0
            ELSE (rate_after - rate_before) / sqrt(variance / n_before + variance / n_after) END AS z
FROM splits
WHERE n_before >= 20 AND n_after >= 20
QUALIFY row_number() OVER (PARTITION BY isp_id ORDER BY round(abs(z), 6) DESC, month) = 1
