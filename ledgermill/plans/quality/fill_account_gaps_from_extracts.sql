WITH latest_cells AS (
    FROM (
        UNPIVOT (SELECT * REPLACE (balance::VARCHAR AS balance) FROM nulled_extracts)
        ON customer_id, account_type, balance INTO NAME cell VALUE known
    )
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY account_id, cell)
),
agreed AS (
    SELECT account_id, cell, min(known) AS known FROM latest_cells GROUP BY ALL HAVING count(DISTINCT known) = 1
),
last_known AS (SELECT account_id, map(list(cell), list(known)) AS known FROM agreed GROUP BY account_id),
filled AS (
    SELECT account_id,
           coalesce(own.customer_id, known['customer_id']) AS customer_id,
           coalesce(own.account_type, known['account_type']) AS account_type,
           coalesce(own.balance, known['balance']::DOUBLE) AS balance,
           (account_id || own.customer_id || own.account_type || own.balance) IS NOT NULL AS was_complete
    FROM nulled_accounts AS own LEFT JOIN last_known USING (account_id)
)
SELECT account_id, customer_id, account_type, balance,
       CASE WHEN was_complete THEN 'complete'
            WHEN (account_id || customer_id || account_type || balance) IS NOT NULL THEN 'repaired'
            ELSE 'incomplete' END AS status,
       CASE WHEN status = 'repaired' AND customer_id IN (SELECT customer_id FROM customers) THEN coalesce(booked, 0)
            ELSE 0 END AS gained_transactions
FROM filled LEFT JOIN (SELECT account_id, count(*) AS booked FROM transactions GROUP BY ALL) USING (account_id)
