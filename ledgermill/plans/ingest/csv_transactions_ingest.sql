SELECT line_id, try_cast(cells[1] AS BIGINT) AS transaction_id, cells[2] AS account_id, cells[3] AS transaction_date,
       try_cast(cells[4] AS DOUBLE) AS amount, cells[5] AS transaction_type
FROM screened_lines
WHERE dataset = 'transactions' AND reason IS NULL
