SELECT dataset, file_name, count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines,
       CASE WHEN count(width) = 0 THEN 'bad_header' WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status
FROM csv_lines LEFT JOIN files_with_header USING (dataset, file_name)
GROUP BY dataset, file_name
