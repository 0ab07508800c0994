SELECT account_id, customer_id, account_type, balance
FROM accounts
WHERE account_id IN (SELECT account_id FROM transactions WHERE amount > 1000)
