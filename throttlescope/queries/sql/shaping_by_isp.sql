-- uses: publish_isp_results
SELECT * EXCLUDE (period, tier)
FROM publish_isp_results
WHERE period = 'all_data' AND tier = 'NULL'
