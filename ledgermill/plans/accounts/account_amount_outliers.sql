WITH medians AS (
    SELECT account_id, transaction_type, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM transactions
    GROUP BY account_id, transaction_type
    HAVING count(*) >= 10
)
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, median_amount
FROM transactions JOIN medians USING (account_id, transaction_type)
WHERE median_amount > 0 AND round(100 * amount) > 10 * round(100 * median_amount)
