SELECT transaction_id, account_id, transaction_date, amount, transaction_type, 'untouched' AS outcome
FROM transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM winning_deliveries)
UNION ALL
SELECT transaction_id, account_id, transaction_date, amount, transaction_type,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM transactions) THEN 'updated' ELSE 'inserted' END
FROM winning_deliveries
