SELECT classifies, transaction_id, account_id, CAST(day AS TIMESTAMP) AS transaction_date, amount, transaction_type
FROM transactions
QUALIFY amount = max(amount) OVER (PARTITION BY classifies)
