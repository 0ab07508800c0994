SELECT transaction_id, account_id, CAST(day AS TIMESTAMP) AS transaction_date, amount, transaction_type, year_month,
       classifies
FROM transactions
