SELECT archive_path, octet_length(content) AS size_bytes
FROM probe_archives
WHERE archive_path NOT IN (SELECT archive_path FROM archive_ledger)
