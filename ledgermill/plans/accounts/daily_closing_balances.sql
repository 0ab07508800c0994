SELECT account_id, day AS transaction_date, round(flow, 2) AS net_flow, round(closing, 2) AS closing_balance
FROM closings
