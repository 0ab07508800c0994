SELECT account_id, a.customer_id AS current_customer_id, e.customer_id AS former_customer_id,
       min(extract_date) AS first_seen, max(extract_date) AS last_seen
FROM nulled_accounts a JOIN nulled_extracts e USING (account_id)
WHERE a.customer_id <> e.customer_id
GROUP BY ALL
