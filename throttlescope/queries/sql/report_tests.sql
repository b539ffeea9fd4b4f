-- The plausible tests that have a provider.
-- uses: located_tests, attach_isp
SELECT *,
       upshaper OR downshaper AS upordownshaper,
       minupburstsize / 2 + maxupburstsize / 2 AS meanupburstsize,
       mindownburstsize / 2 + maxdownburstsize / 2 AS meandownburstsize
FROM located_tests JOIN attach_isp USING (test_id)
WHERE data_quality IS NULL
