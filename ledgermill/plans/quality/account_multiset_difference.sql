SELECT account_id, customer_id, account_type, balance,
       count(*) FILTER (extract_date IS NULL) AS current_count, count(extract_date) AS extract_count
FROM (FROM nulled_accounts
      UNION ALL BY NAME
      FROM nulled_extracts WHERE extract_date = (SELECT max(extract_date) FROM account_extracts))
GROUP BY account_id, customer_id, account_type, balance
HAVING current_count <> extract_count
