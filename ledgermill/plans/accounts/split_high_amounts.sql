SELECT account_id, day AS transaction_date, transaction_type, count(*) AS part_count,
       round(sum(amount), 2) AS amount_total, max(amount) AS largest_part
FROM transactions
WHERE transaction_type IN ('deposit', 'withdrawal') AND amount > 0 AND classifies <> 'high' AND day IS NOT NULL
GROUP BY account_id, day, transaction_type
HAVING count(DISTINCT transaction_id) > 1 AND round(sum(amount), 2) > 1000
