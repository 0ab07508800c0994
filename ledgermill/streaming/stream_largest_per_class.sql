SELECT classifies, amount AS max_trans_amount, delivery_id, transaction_id, account_id
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY classifies ORDER BY amount DESC, delivery_id) = 1
