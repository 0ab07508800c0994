SELECT year_month, week_number, classifies, count(*) AS number_of_transactions
FROM transactions
GROUP BY year_month, week_number, classifies
