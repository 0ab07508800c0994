SELECT year_month, account_type, classifies, count(*) AS number_of_transactions,
       count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(amount) FILTER (transaction_type = 'deposit'), 0) AS total_deposit,
       coalesce(sum(amount) FILTER (transaction_type = 'withdrawal'), 0) AS total_withdraw
FROM paired
WHERE day IS NOT NULL
GROUP BY ROLLUP (year_month, account_type, classifies)
HAVING count(*) > 0
