SELECT account_type, year_month, sum(balance) AS total_balance
FROM paired
GROUP BY account_type, year_month
