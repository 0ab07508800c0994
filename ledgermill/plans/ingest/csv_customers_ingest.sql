SELECT line_id, cells[1] AS customer_id, cells[2] AS customer_name,
       CASE WHEN regexp_full_match(cells[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cells[3] >= '0001'
            THEN try_cast(cells[3] AS TIMESTAMP) END AS join_date
FROM screened_lines
WHERE dataset = 'customers' AND reason IS NULL
