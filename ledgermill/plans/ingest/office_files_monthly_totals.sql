WITH records AS (
    SELECT dataset, cells
    FROM screened_lines JOIN files_with_header USING (dataset, file_name)
    WHERE reason IS NULL AND list_count(cells) = width
)
SELECT t.cells[2] AS account_id,
       CASE WHEN regexp_full_match(t.cells[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t.cells[3] >= '0001'
            THEN strftime(try_cast(t.cells[3] AS DATE), '%Y-%m') END AS year_month,
       sum(try_cast(t.cells[4] AS DOUBLE)) FILTER (t.cells[5] = 'deposit') AS total_deposit,
       sum(try_cast(t.cells[4] AS DOUBLE)) FILTER (t.cells[5] = 'withdrawal') AS total_withdraw
FROM records t
JOIN records a ON a.dataset = 'accounts' AND a.cells[1] = t.cells[2]
JOIN records c ON c.dataset = 'customers' AND c.cells[1] = a.cells[2]
WHERE t.dataset = 'transactions' AND t.cells[5] IN ('deposit', 'withdrawal')
GROUP BY ALL
