-- uses: publish_country_results
SELECT * EXCLUDE (period, tier)
FROM publish_country_results
WHERE period = 'all_data' AND tier = 'NULL'
