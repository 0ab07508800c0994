SELECT 0 AS table_version, account_id, year_month, sum(amount) AS total_deposit
FROM paired
WHERE transaction_type = 'deposit' AND day < DATE '2024-07-16'
GROUP BY account_id, year_month
UNION ALL
SELECT 1, account_id, year_month, sum(amount)
FROM paired
WHERE transaction_type = 'deposit' AND day IS NOT NULL
GROUP BY account_id, year_month
