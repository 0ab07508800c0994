SELECT transaction_type, count(*) AS row_count, sum(amount) AS amount_total,
       any_value(CASE WHEN tidied IN ('deposit', 'withdrawal') THEN tidied END) AS looks_like
FROM (SELECT *, translate(trim(transaction_type, ' ' || chr(160)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidied
      FROM transactions)
WHERE transaction_type NOT IN ('deposit', 'withdrawal')
GROUP BY transaction_type
