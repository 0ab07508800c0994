SELECT dataset, input_rows, input_rows - kept_rows AS dropped_rows, kept_rows
FROM (VALUES ('transactions', (SELECT count(*) FROM bank_transactions), (SELECT count(*) FROM transactions)),
             ('accounts', (SELECT count(*) FROM bank_accounts), (SELECT count(*) FROM accounts)),
             ('customers', (SELECT count(*) FROM bank_customers), (SELECT count(*) FROM customers)))
     AS counts(dataset, input_rows, kept_rows)
