SELECT 'transactions' AS dataset, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS variant_count
FROM nulled_transactions whole_row WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', account_id, count(*), count(DISTINCT whole_row)
FROM nulled_accounts whole_row WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'customers', customer_id, count(*), count(DISTINCT whole_row)
FROM nulled_customers whole_row WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
