SELECT account_id, transaction_date, amount, transaction_type, count(DISTINCT transaction_id) AS id_count,
       min(transaction_id) AS first_id, max(transaction_id) AS last_id
FROM transactions
GROUP BY account_id, transaction_date, amount, transaction_type
HAVING id_count > 1
