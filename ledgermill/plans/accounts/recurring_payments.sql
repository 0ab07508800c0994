WITH months AS (
    SELECT account_id, transaction_type, amount, date_trunc('month', day) AS month,
           min(day) AS first_date, max(day) AS last_date
    FROM transactions
    WHERE amount > 0 AND day IS NOT NULL
    GROUP BY ALL
),
starts AS (
    FROM months ANTI JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM months)
    USING (account_id, transaction_type, amount, month)
)
SELECT account_id, transaction_type, amount, starts.first_date, max(months.last_date) AS last_date,
       count(*) AS month_count
FROM months ASOF JOIN starts USING (account_id, transaction_type, amount, month)
GROUP BY account_id, transaction_type, amount, starts.first_date
HAVING count(*) >= 3
