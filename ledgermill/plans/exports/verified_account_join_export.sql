SELECT transaction_id, account_id, transaction_date, amount, transaction_type, customer_id, account_type, balance
FROM transactions JOIN accounts USING (account_id)
