-- uses: log_readings
SELECT * EXCLUDE (log_no) FROM log_readings
