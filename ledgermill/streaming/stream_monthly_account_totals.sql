SELECT account_id, year_month,
       sum(amount) FILTER (transaction_type = 'deposit') AS total_deposit,
       sum(amount) FILTER (transaction_type = 'withdrawal') AS total_withdraw
FROM deliveries JOIN accounts USING (account_id) JOIN customers USING (customer_id)
WHERE transaction_type IN ('deposit', 'withdrawal')
GROUP BY account_id, year_month
