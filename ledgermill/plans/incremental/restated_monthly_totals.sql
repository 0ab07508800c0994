WITH ledgers AS (
    SELECT 'old' AS age, * FROM transactions
    UNION ALL BY NAME
    SELECT 'new' AS age, * FROM transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM winning_deliveries)
    UNION ALL BY NAME
    SELECT 'new' AS age, * FROM winning_deliveries
),
totals AS (
    SELECT account_id, year_month, transaction_type,
           sum(amount) FILTER (age = 'old') AS old_sum, sum(amount) FILTER (age = 'new') AS new_sum
    FROM ledgers JOIN accounts USING (account_id) JOIN customers USING (customer_id)
    WHERE transaction_type IN ('deposit', 'withdrawal')
    GROUP BY ALL
)
SELECT account_id, year_month, transaction_type, round(old_sum, 2) AS old_total, round(new_sum, 2) AS new_total,
       round(coalesce(new_sum, 0) - coalesce(old_sum, 0), 2) AS difference
FROM totals
QUALIFY count(old_sum) OVER (PARTITION BY year_month) > 0 AND old_total IS DISTINCT FROM new_total
