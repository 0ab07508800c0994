WITH flows AS (
    SELECT account_id, year_month, date_trunc('month', min(day)) AS month_start,
           sum(amount) FILTER (transaction_type = 'deposit') AS total_deposit,
           sum(amount) FILTER (transaction_type = 'withdrawal') AS total_withdraw,
           round(coalesce(total_deposit, 0) - coalesce(total_withdraw, 0), 2) AS net_flow
    FROM paired
    WHERE transaction_type IN ('deposit', 'withdrawal')
    GROUP BY account_id, year_month
)
SELECT this.* EXCLUDE (month_start), earlier.net_flow AS previous_net_flow
FROM flows this
LEFT JOIN flows earlier
       ON earlier.account_id = this.account_id AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
