-- Those of the records that come from accepted files.
SELECT lines.* FROM record_lines lines JOIN file_headers ON file_id = line_no.file_id WHERE status = 'accepted'
