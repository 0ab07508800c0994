WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY account_id ORDER BY sent_at) + INTERVAL 30 MINUTES AS is_start
    FROM deliveries
),
numbered AS (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY account_id ORDER BY sent_at) AS burst FROM gaps)
SELECT account_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS delivery_count,
       count(*) FILTER (amount > 1000) AS high_count
FROM numbered
GROUP BY account_id, burst
HAVING count(*) >= 3
