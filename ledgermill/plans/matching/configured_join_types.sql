SELECT 'inner' AS join_type, count(*) AS row_count FROM nulled_transactions JOIN nulled_accounts USING (account_id)
UNION ALL SELECT 'left', count(*) FROM nulled_transactions LEFT JOIN nulled_accounts USING (account_id)
UNION ALL SELECT 'right', count(*) FROM nulled_transactions RIGHT JOIN nulled_accounts USING (account_id)
UNION ALL SELECT 'full', count(*) FROM nulled_transactions FULL JOIN nulled_accounts USING (account_id)
UNION ALL SELECT 'left_semi', count(*) FROM nulled_transactions SEMI JOIN nulled_accounts USING (account_id)
UNION ALL SELECT 'left_anti', count(*) FROM nulled_transactions ANTI JOIN nulled_accounts USING (account_id)
