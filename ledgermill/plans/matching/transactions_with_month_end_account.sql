SELECT transaction_id, account_id, year_month, amount, customer_id, account_type, balance
FROM transactions JOIN extracts USING (account_id)
WHERE year(extract_date) = year(day) AND month(extract_date) = month(day)
