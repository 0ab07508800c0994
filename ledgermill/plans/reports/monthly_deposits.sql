SELECT account_id, year_month, sum(amount) AS total_deposit
FROM paired
WHERE transaction_type = 'deposit'
GROUP BY account_id, year_month
