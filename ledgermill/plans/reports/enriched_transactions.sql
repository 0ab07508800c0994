SELECT transaction_id, account_id, CAST(day AS TIMESTAMP) AS transaction_date, amount, transaction_type, year_month,
       customer_id, account_type, balance, customer_name, CAST(join_day AS TIMESTAMP) AS join_date
FROM paired
