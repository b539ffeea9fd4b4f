-- uses: log_identities
SELECT * EXCLUDE (log_no) FROM log_identities
