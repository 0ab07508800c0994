WITH kept AS (
    FROM nulled_extracts
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND account_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, extract_date ORDER BY customer_id, account_type) = 1
),
starts AS (
    FROM kept
    WINDOW by_date AS (PARTITION BY account_id ORDER BY extract_date)
    QUALIFY customer_id IS DISTINCT FROM lag(customer_id) OVER by_date
         OR account_type IS DISTINCT FROM lag(account_type) OVER by_date
)
SELECT account_id, customer_id, account_type, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY account_id ORDER BY extract_date) AS valid_to
FROM starts
