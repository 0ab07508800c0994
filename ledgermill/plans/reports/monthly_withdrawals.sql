SELECT account_id, year_month, sum(amount) AS total_withdraw
FROM paired
WHERE transaction_type = 'withdrawal'
GROUP BY account_id, year_month
