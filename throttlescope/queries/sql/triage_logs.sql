-- uses: log_lines
SELECT archive_path, member_path, status FROM log_lines
