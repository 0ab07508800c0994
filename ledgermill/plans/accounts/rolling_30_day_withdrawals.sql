SELECT DISTINCT ON (account_id, day) account_id, day AS transaction_date, count(*) OVER recent AS withdrawal_count,
       round(sum(amount) OVER recent, 2) AS total_withdraw
FROM transactions
WHERE transaction_type = 'withdrawal' AND day IS NOT NULL
WINDOW recent AS (PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
