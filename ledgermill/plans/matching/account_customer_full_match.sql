SELECT a.account_id, a.customer_id AS account_customer_id, a.account_type, a.balance,
       c.customer_id, c.customer_name, c.join_date,
       CASE WHEN a.present AND c.present THEN 'both' WHEN a.present THEN 'account_only' ELSE 'customer_only' END
           AS match_state
FROM (SELECT *, true AS present FROM nulled_accounts) a
FULL JOIN (SELECT *, true AS present FROM nulled_customers) c ON a.customer_id = c.customer_id
