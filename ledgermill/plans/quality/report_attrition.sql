WITH stages AS (
    SELECT year_month, 'input' AS stage FROM bank_transactions LEFT JOIN real_days ON date_text = transaction_date
    UNION ALL
    SELECT year_month, 'complete' FROM transactions
    UNION ALL
    SELECT year_month, 'account' FROM transactions WHERE account_id IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT year_month, 'customer' FROM transactions
    WHERE account_id IN (SELECT account_id FROM accounts JOIN customers USING (customer_id))
    UNION ALL
    SELECT year_month, 'reported' FROM paired
)
SELECT year_month,
       count(*) FILTER (stage = 'input') AS input_rows,
       count(*) FILTER (stage = 'complete') AS complete_rows,
       count(*) FILTER (stage = 'account') AS with_account,
       count(*) FILTER (stage = 'customer') AS with_customer,
       count(*) FILTER (stage = 'reported') AS reported_rows
FROM stages
GROUP BY year_month
