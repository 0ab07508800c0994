WITH effects AS (
    SELECT account_id,
           sum(direction * CASE transaction_type WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount END)
               AS effect
    FROM (SELECT *, 1 AS direction FROM winning_deliveries
          UNION ALL BY NAME
          SELECT *, -1 AS direction FROM transactions SEMI JOIN winning_deliveries USING (transaction_id))
    GROUP BY account_id
)
SELECT account_id, round(balance + coalesce(effect, 0), 2) AS live_balance
FROM (SELECT account_id, min(balance) AS balance FROM accounts GROUP BY account_id HAVING count(DISTINCT balance) = 1)
LEFT JOIN effects USING (account_id)
