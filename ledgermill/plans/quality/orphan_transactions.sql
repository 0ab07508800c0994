SELECT transaction_id, account_id, transaction_date, amount, transaction_type,
       CASE WHEN account_id IN (SELECT account_id FROM accounts) THEN 'no_customer' ELSE 'no_account' END AS reason
FROM transactions
WHERE account_id NOT IN (SELECT account_id FROM accounts JOIN customers USING (customer_id))
