WITH booked AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM nulled_transactions),
matches AS (
    SELECT delivery_id, row_no, true AS by_id FROM nulled_feed JOIN booked USING (transaction_id)
    UNION ALL
    SELECT delivery_id, row_no, false FROM nulled_feed JOIN booked USING (account_id, transaction_date, amount)
)
SELECT delivery_id, count(*) FILTER (by_id) AS id_matches, count(*) FILTER (NOT by_id) AS content_matches,
       count(DISTINCT row_no) AS any_matches
FROM matches
GROUP BY delivery_id
