WITH agreed AS (
    SELECT account_id, min(balance) AS balance FROM accounts GROUP BY ALL HAVING min(balance) = max(balance)
),
openings AS (
    SELECT account_id, coalesce(arg_min(closing - flow, day), min(agreed.balance)) AS opening
    FROM agreed LEFT JOIN closings USING (account_id)
    GROUP BY account_id
),
-- Every day of each month, and the day before its first.
month_days AS (
    SELECT month_end, month_end - CAST(unnest(range(day(month_end) + 1)) AS INTEGER) AS day
    FROM (SELECT DISTINCT last_day(start_date) AS month_end FROM reporting_periods WHERE period_kind = 'month')
),
-- A day without flows closes as the last day with flows did, or else as the account opened.
every_closing AS (
    SELECT account_id, month_end, account_days.day, coalesce(closing, opening) AS closing
    FROM (FROM openings, month_days) AS account_days ASOF LEFT JOIN closings USING (account_id, day)
)
SELECT account_id, strftime(month_end, '%Y-%m') AS year_month, round(arg_min(closing, day), 2) AS opening_balance,
       round(arg_max(closing, day), 2) AS closing_balance,
       avg(round(closing, 2)) FILTER (last_day(day) = month_end) AS average_balance
FROM every_closing
GROUP BY account_id, month_end
