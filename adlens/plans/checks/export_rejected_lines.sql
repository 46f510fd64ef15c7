SELECT file_id, line_no, platform, reason, column_name, line FROM judged_lines WHERE accepted AND reason IS NOT NULL
