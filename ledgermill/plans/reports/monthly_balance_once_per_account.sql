SELECT account_type, year_month, count(*) AS account_count, sum(balance) AS total_balance
FROM (SELECT account_type, year_month, account_id, max(balance) AS balance
      FROM paired
      GROUP BY account_type, year_month, account_id)
GROUP BY account_type, year_month
