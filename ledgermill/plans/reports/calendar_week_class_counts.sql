SELECT year_month,
       CAST((dayofmonth(day) + isodow(date_trunc('month', day)) - 2) // 7 + 1 AS INTEGER) AS week_of_month,
       classifies, count(*) AS number_of_transactions
FROM transactions
WHERE day IS NOT NULL
GROUP BY ALL
