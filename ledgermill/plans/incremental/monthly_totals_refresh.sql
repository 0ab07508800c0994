WITH merged AS (
    FROM transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM winning_deliveries)
    UNION ALL BY NAME
    FROM winning_deliveries
)
SELECT account_id, year_month,
       round(sum(amount) FILTER (transaction_type = 'deposit'), 2) AS total_deposit,
       round(sum(amount) FILTER (transaction_type = 'withdrawal'), 2) AS total_withdraw
FROM merged JOIN accounts USING (account_id) JOIN customers USING (customer_id)
WHERE transaction_type IN ('deposit', 'withdrawal')
GROUP BY account_id, year_month
