SELECT classifies, max(amount) AS max_trans_amount
FROM transactions
GROUP BY classifies
