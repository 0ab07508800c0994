WITH spellings AS (
    SELECT account_id, translate(trim(account_id, ' ' || chr(160)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz') AS tidy_id
    FROM (SELECT account_id FROM transactions UNION SELECT account_id FROM accounts)
),
unambiguous AS (
    SELECT tidy_id, min(account_id) AS suggested_account_id
    FROM spellings SEMI JOIN accounts USING (account_id)
    GROUP BY tidy_id
    HAVING count(*) = 1
)
SELECT account_id, suggested_account_id, count(*) AS row_count, sum(amount) AS amount_total
FROM transactions ANTI JOIN accounts USING (account_id)
JOIN spellings USING (account_id) JOIN unambiguous USING (tidy_id)
GROUP BY account_id, suggested_account_id
