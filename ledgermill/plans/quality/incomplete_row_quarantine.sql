SELECT *
FROM (SELECT *, concat_ws(',', CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                               CASE WHEN account_id IS NULL THEN 'account_id' END,
                               CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
                               CASE WHEN amount IS NULL THEN 'amount' END,
                               CASE WHEN transaction_type IS NULL THEN 'transaction_type' END) AS missing_columns
      FROM nulled_transactions)
WHERE missing_columns <> ''
