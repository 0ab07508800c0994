WITH counts(dataset, column_name, row_count, value_count, distinct_count) AS (
    SELECT 'transactions', 'transaction_id', count(*), count(transaction_id), count(DISTINCT transaction_id)
    FROM nulled_transactions
    UNION ALL
    SELECT 'transactions', 'account_id', count(*), count(account_id), count(DISTINCT account_id)
    FROM nulled_transactions
    UNION ALL
    SELECT 'transactions', 'transaction_date', count(*), count(transaction_date), count(DISTINCT transaction_date)
    FROM nulled_transactions
    UNION ALL
    SELECT 'transactions', 'amount', count(*), count(amount), count(DISTINCT amount)
    FROM nulled_transactions
    UNION ALL
    SELECT 'transactions', 'transaction_type', count(*), count(transaction_type), count(DISTINCT transaction_type)
    FROM nulled_transactions
    UNION ALL
    SELECT 'accounts', 'account_id', count(*), count(account_id), count(DISTINCT account_id)
    FROM nulled_accounts
    UNION ALL
    SELECT 'accounts', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id)
    FROM nulled_accounts
    UNION ALL
    SELECT 'accounts', 'account_type', count(*), count(account_type), count(DISTINCT account_type)
    FROM nulled_accounts
    UNION ALL
    SELECT 'accounts', 'balance', count(*), count(balance), count(DISTINCT balance)
    FROM nulled_accounts
    UNION ALL
    SELECT 'customers', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id)
    FROM nulled_customers
    UNION ALL
    SELECT 'customers', 'customer_name', count(*), count(customer_name), count(DISTINCT customer_name)
    FROM nulled_customers
    UNION ALL
    SELECT 'customers', 'join_date', count(*), count(join_date), count(DISTINCT join_date)
    FROM nulled_customers
)
SELECT dataset, column_name, row_count, row_count - value_count AS missing_count, distinct_count
FROM counts
