-- uses: read_asn_map, read_isp_names
SELECT as_number,
       CASE WHEN a.isp_id IS NULL THEN 'added'
            WHEN b.isp_id IS NULL THEN 'removed'
            WHEN a.isp_id <> b.isp_id THEN 'moved'
            WHEN a.isp_name IS DISTINCT FROM b.isp_name THEN 'renamed'
            ELSE 'same' END AS change,
       a.isp_id AS old_isp_id, b.isp_id AS new_isp_id,
       a.isp_name AS old_isp_name, b.isp_name AS new_isp_name
FROM (FROM asn_map LEFT JOIN isp_names USING (isp_id)) AS a
FULL JOIN (FROM read_asn_map LEFT JOIN read_isp_names USING (isp_id)) AS b USING (as_number)
