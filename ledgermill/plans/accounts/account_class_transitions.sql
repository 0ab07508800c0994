WITH months AS (
    SELECT account_id, year_month, date_trunc('month', day) AS month, arg_max(classifies, amount) AS classifies
    FROM transactions
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT later.year_month, coalesce(earlier.classifies, 'inactive') AS previous_class, later.classifies,
       count(*) AS account_count
FROM months later
LEFT JOIN months earlier ON earlier.account_id = later.account_id AND earlier.month + INTERVAL 1 MONTH = later.month
GROUP BY ALL
