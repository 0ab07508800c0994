SELECT year_month,
       CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium' WHEN amount < 500 THEN 'low'
            ELSE 'None' END AS classifies,
       count(*) AS number_of_transactions
FROM nulled_transactions LEFT JOIN real_days ON date_text = transaction_date
GROUP BY ALL
