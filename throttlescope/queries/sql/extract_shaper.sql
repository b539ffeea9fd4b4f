-- uses: log_verdicts
SELECT * EXCLUDE (log_no) FROM log_verdicts
