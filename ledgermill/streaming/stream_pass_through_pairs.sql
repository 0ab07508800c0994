SELECT d.delivery_id AS deposit_delivery_id, w.delivery_id AS withdrawal_delivery_id, account_id, amount
FROM deliveries d JOIN deliveries w USING (account_id, amount)
WHERE d.transaction_type = 'deposit' AND w.transaction_type = 'withdrawal' AND amount > 0
  AND w.sent_at BETWEEN d.sent_at AND d.sent_at + INTERVAL 60 MINUTES
