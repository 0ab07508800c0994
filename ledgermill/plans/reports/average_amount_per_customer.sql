SELECT customer_id, avg(amount) AS avg_transaction_amount
FROM paired
GROUP BY customer_id
