SELECT f.source_system, date_trunc('hour', f.sent_at) AS hour_start, count(*) AS delivered_rows,
       count(*) FILTER (d.delivery_id IS NULL) AS dropped_rows,
       count(*) FILTER (d.delivery_id IS NOT NULL AND d.day IS NULL) AS bad_date_rows
FROM transaction_feed f LEFT JOIN deliveries d ON d.delivery_id = f.delivery_id
GROUP BY ALL
