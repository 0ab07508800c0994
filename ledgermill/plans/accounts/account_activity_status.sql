SELECT account_id, count(day) AS transaction_count, max(day) AS last_date,
       CAST((SELECT max(day) FROM transactions) - max(day) AS INTEGER) AS idle_days,
       CASE WHEN count(day) = 0 THEN 'unused'
            WHEN (SELECT max(day) FROM transactions) - max(day) > 90 THEN 'dormant'
            ELSE 'active' END AS status
FROM (SELECT DISTINCT account_id FROM accounts) LEFT JOIN transactions USING (account_id)
GROUP BY account_id
