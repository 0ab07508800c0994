WITH booked AS (FROM transactions WHERE day IS NOT NULL),
additions AS (
    FROM deliveries
    WHERE day IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM booked)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, delivery_id DESC) = 1
)
SELECT year_month, week_number, classifies, count(*) AS number_of_transactions, count(delivery_id) AS added_count
FROM (FROM booked UNION ALL BY NAME FROM additions)
GROUP BY year_month, week_number, classifies
