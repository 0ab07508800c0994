WITH agreed AS (
    SELECT account_id, min(balance) AS balance FROM accounts GROUP BY ALL HAVING min(balance) = max(balance)
),
states AS (
    SELECT account_id, day, round(closing, 2) AS closing FROM closings
    UNION ALL
    SELECT account_id, DATE '-infinity', round(coalesce(arg_min(closing - flow, day), min(agreed.balance)), 2)
    FROM agreed LEFT JOIN closings USING (account_id)
    GROUP BY account_id
),
overdrawn AS (FROM states WHERE closing < 0),
in_credit AS (SELECT account_id, day AS cleared_on FROM states WHERE closing >= 0)
SELECT overdrawn.account_id, nullif(min(day), DATE '-infinity') AS overdrawn_from, cleared_on,
       CAST(cleared_on - overdrawn_from AS INTEGER) AS overdrawn_days, min(closing) AS lowest_balance
FROM overdrawn ASOF LEFT JOIN in_credit ON overdrawn.account_id = in_credit.account_id AND day < cleared_on
GROUP BY overdrawn.account_id, cleared_on
