WITH known AS (
    SELECT account_id, extract_date, min(balance) AS balance
    FROM extracts
    GROUP BY account_id, extract_date
    HAVING count(DISTINCT balance) = 1
),
changes AS (
    SELECT account_id, extract_date, lag(extract_date) OVER by_date AS previous_date,
           round(balance - lag(balance) OVER by_date, 2) AS balance_change
    FROM known
    WINDOW by_date AS (PARTITION BY account_id ORDER BY extract_date)
)
SELECT c.account_id, c.extract_date, c.previous_date, c.balance_change,
       round(sum(CASE transaction_type WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount ELSE 0 END), 2)
           AS net_flow
FROM changes c
LEFT JOIN transactions t ON t.account_id = c.account_id AND t.day > c.previous_date AND t.day <= c.extract_date
GROUP BY c.account_id, c.extract_date, c.previous_date, c.balance_change
HAVING c.balance_change <> net_flow
