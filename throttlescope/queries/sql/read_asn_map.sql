-- uses: accepted_asn_map
SELECT as_number, min(isp_id) AS isp_id FROM accepted_asn_map GROUP BY as_number
