-- uses: shaping_by_country
SELECT * FROM shaping_by_country
