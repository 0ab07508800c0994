SELECT line_id, dataset, file_name, line_no, line_text, reason
FROM screened_lines
WHERE reason IS NOT NULL
