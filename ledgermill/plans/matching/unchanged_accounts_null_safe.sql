SELECT account_id, a.customer_id, a.account_type, e.balance AS earlier_balance, a.balance AS current_balance
FROM nulled_accounts a JOIN nulled_extracts e USING (account_id)
WHERE e.extract_date = (SELECT min(extract_date) FROM account_extracts)
  AND a.customer_id IS NOT DISTINCT FROM e.customer_id
  AND a.account_type IS NOT DISTINCT FROM e.account_type
