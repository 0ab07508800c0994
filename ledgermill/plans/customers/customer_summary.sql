SELECT customer_id, count(DISTINCT account_id) AS account_count, count(amount) AS transaction_count,
       count(*) FILTER (amount > 1000) AS high_count,
       coalesce(sum(amount) FILTER (transaction_type = 'deposit'), 0) AS total_deposit,
       coalesce(sum(amount) FILTER (transaction_type = 'withdrawal'), 0) AS total_withdraw,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT DISTINCT customer_id FROM customers)
LEFT JOIN (SELECT DISTINCT account_id, customer_id FROM accounts) USING (customer_id)
LEFT JOIN transactions USING (account_id)
GROUP BY customer_id
