SELECT transaction_id, account_id, customer_id, day AS transaction_date, join_day AS join_date,
       CAST(join_day - day AS INTEGER) AS days_early
FROM paired
WHERE day < join_day
