SELECT DISTINCT transaction_id, account_id, transaction_date, amount, transaction_type
FROM deliveries
