SELECT CAST(sent_at AS DATE) AS load_date, classifies, count(*) AS row_count, sum(amount) AS amount_total,
       count(*) FILTER (day < CAST(sent_at AS DATE)) AS late_count
FROM deliveries
GROUP BY load_date, classifies
