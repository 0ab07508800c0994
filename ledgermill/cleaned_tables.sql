WITH
-- The texts that stand for a missing cell.
markers(marker) AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#NA',
                   '#N/A N/A', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
),

-- All rows, with null in place of each missing cell.
nulled_transactions AS (
    SELECT * REPLACE (
        CASE WHEN account_id NOT IN (FROM markers) THEN account_id END AS account_id,
        CASE WHEN transaction_date NOT IN (FROM markers) THEN transaction_date END AS transaction_date,
        CASE WHEN NOT isnan(amount) THEN amount END AS amount,
        CASE WHEN transaction_type NOT IN (FROM markers) THEN transaction_type END AS transaction_type)
    FROM bank_transactions
),
nulled_feed AS (
    SELECT * REPLACE (
        CASE WHEN account_id NOT IN (FROM markers) THEN account_id END AS account_id,
        CASE WHEN transaction_date NOT IN (FROM markers) THEN transaction_date END AS transaction_date,
        CASE WHEN NOT isnan(amount) THEN amount END AS amount,
        CASE WHEN transaction_type NOT IN (FROM markers) THEN transaction_type END AS transaction_type)
    FROM transaction_feed
),
nulled_accounts AS (
    SELECT * REPLACE (
        CASE WHEN account_id NOT IN (FROM markers) THEN account_id END AS account_id,
        CASE WHEN customer_id NOT IN (FROM markers) THEN customer_id END AS customer_id,
        CASE WHEN account_type NOT IN (FROM markers) THEN account_type END AS account_type,
        CASE WHEN NOT isnan(balance) THEN balance END AS balance)
    FROM bank_accounts
),
nulled_extracts AS (
    SELECT * REPLACE (
        CASE WHEN account_id NOT IN (FROM markers) THEN account_id END AS account_id,
        CASE WHEN customer_id NOT IN (FROM markers) THEN customer_id END AS customer_id,
        CASE WHEN account_type NOT IN (FROM markers) THEN account_type END AS account_type,
        CASE WHEN NOT isnan(balance) THEN balance END AS balance)
    FROM account_extracts
),
nulled_customers AS (
    SELECT CASE WHEN customer_id NOT IN (FROM markers) THEN customer_id END AS customer_id,
           CASE WHEN customer_name NOT IN (FROM markers) THEN customer_name END AS customer_name,
           CASE WHEN join_date NOT IN (FROM markers) THEN join_date END AS join_date
    FROM bank_customers
),

-- Each date text that is exactly a real yyyy-MM-dd day.
real_days AS (
    SELECT date_text, day, strftime(day, '%Y-%m') AS year_month,
           CAST(week(day) - week(date_trunc('month', day)) + 1 AS INTEGER) AS week_number
    FROM (SELECT date_text, try_cast(date_text AS DATE) AS day
          FROM (SELECT transaction_date AS date_text FROM bank_transactions
                UNION SELECT transaction_date FROM transaction_feed
                UNION SELECT join_date FROM bank_customers))
    WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001' AND day IS NOT NULL
),

-- The complete rows. Transactions and deliveries also have their day, month, week and amount class.
transactions AS (
    SELECT t.*, d.day, d.year_month, d.week_number,
           CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium' ELSE 'low' END AS classifies
    FROM (FROM nulled_transactions WHERE COLUMNS(*) IS NOT NULL) t
    LEFT JOIN real_days d ON d.date_text = t.transaction_date
),
deliveries AS (
    SELECT f.*, d.day, d.year_month, d.week_number,
           CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium' ELSE 'low' END AS classifies
    FROM (FROM nulled_feed WHERE COLUMNS(*) IS NOT NULL) f
    LEFT JOIN real_days d ON d.date_text = f.transaction_date
),
accounts AS (FROM nulled_accounts WHERE COLUMNS(*) IS NOT NULL),
extracts AS (FROM nulled_extracts WHERE COLUMNS(*) IS NOT NULL),
customers AS (
    SELECT c.*, d.day AS join_day
    FROM (FROM nulled_customers WHERE COLUMNS(*) IS NOT NULL) c
    LEFT JOIN real_days d ON d.date_text = c.join_date
),

paired AS (SELECT * FROM transactions JOIN accounts USING (account_id) JOIN customers USING (customer_id)),

-- The net flow and closing balance of each day with flows, for accounts whose rows agree on today's balance.
closings AS (
    SELECT account_id, day, flow, balance - coalesce(sum(flow) OVER later_days, 0) AS closing
    FROM (SELECT account_id, day, sum(CASE transaction_type WHEN 'deposit' THEN amount ELSE -amount END) AS flow
          FROM transactions
          WHERE transaction_type IN ('deposit', 'withdrawal') AND day IS NOT NULL
          GROUP BY account_id, day)
    JOIN (SELECT account_id, min(balance) AS balance FROM accounts GROUP BY ALL HAVING count(DISTINCT balance) = 1)
        USING (account_id)
    WINDOW later_days AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),

winning_deliveries AS (
    FROM deliveries QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, delivery_id DESC) = 1
),

-- The office files: those with the right header, and each record line with its cells and any reason to reject it.
headers(dataset, header) AS (
    VALUES ('transactions', 'transaction_id,account_id,transaction_date,amount,transaction_type'),
           ('accounts', 'account_id,customer_id,account_type,balance'),
           ('customers', 'customer_id,customer_name,join_date')
),
files_with_header AS (
    SELECT DISTINCT dataset, file_name, len(string_split(header, ',')) AS width
    FROM csv_lines JOIN headers USING (dataset)
    WHERE line_no = 1 AND line_text IN (header, chr(65279) || header)
),
split_lines AS (
    SELECT * EXCLUDE (marker_list),
           [CASE WHEN NOT list_contains(marker_list, cell) THEN cell END
            FOR cell IN [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]] AS cells
    FROM csv_lines, (SELECT list(marker) AS marker_list FROM markers)
    WHERE line_no <> 1 AND line_text <> ''
),
screened_lines AS (
    SELECT split_lines.*,
           CASE WHEN width IS NULL THEN 'bad_header'
                WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'bad_quoting'
                WHEN len(cells) > width THEN 'too_many_fields'
                WHEN dataset = 'transactions' AND NOT regexp_full_match(cells[1], '[0-9]{1,18}') THEN 'bad_number'
                WHEN NOT regexp_full_match(cells[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
           END AS reason
    FROM split_lines LEFT JOIN files_with_header USING (dataset, file_name)
)
