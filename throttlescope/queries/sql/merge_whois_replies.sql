-- uses: parse_whois
SELECT *, false AS is_new FROM ip_as
UNION ALL
SELECT *, true FROM parse_whois ANTI JOIN ip_as USING (ip)
