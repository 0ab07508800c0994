SELECT year_month, week_number, classifies, count(*) AS number_of_transactions
FROM deliveries
GROUP BY year_month, week_number, classifies
