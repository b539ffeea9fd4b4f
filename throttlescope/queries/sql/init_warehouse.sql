-- uses: read_country_ranges, read_city_blocks, read_city_locations, read_regions
-- uses: read_asn_map, read_isp_names, read_time_zones
WITH feeds(feed, preamble, n_accepted, n_loaded) AS (VALUES
    ('country_ranges', 0,
     (SELECT count(*) FROM accepted_country_ranges), (SELECT count(*) FROM read_country_ranges)),
    ('city_blocks', 2,
     (SELECT count(*) FROM accepted_city_blocks), (SELECT count(*) FROM read_city_blocks)),
    ('city_locations', 2,
     (SELECT count(*) FROM accepted_city_locations), (SELECT count(*) FROM read_city_locations)),
    ('regions', 0, (SELECT count(*) FROM read_regions), (SELECT count(*) FROM read_regions)),
    ('asn_map', 0, (SELECT count(*) FROM accepted_asn_map), (SELECT count(*) FROM read_asn_map)),
    ('isp_names', 0,
     (SELECT count(*) FROM accepted_isp_names), (SELECT count(*) FROM read_isp_names)),
    ('time_zones', 2,
     (SELECT count(*) FROM accepted_time_zones), (SELECT count(*) FROM read_time_zones))
)
SELECT feed, count(line) AS n_lines,
       count(*) FILTER (line_no BETWEEN 1 AND preamble) AS n_preamble,
       n_lines - n_preamble - n_accepted AS n_rejected,
       n_accepted - n_loaded AS n_duplicates, n_loaded
FROM feeds LEFT JOIN feed_lines USING (feed)
GROUP BY feed, n_accepted, n_loaded
