-- uses: checked_lines
SELECT lineid, file_name, status FROM checked_lines
