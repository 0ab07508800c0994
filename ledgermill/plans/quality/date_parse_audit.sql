SELECT 'transactions' AS dataset, transaction_date AS date_text, count(*) AS row_count
FROM transactions WHERE day IS NULL GROUP BY transaction_date
UNION ALL
SELECT 'customers', join_date, count(*)
FROM customers WHERE join_day IS NULL GROUP BY join_date
