SELECT source_system, count(*) AS delivery_count,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_days,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days,
       max(days) AS max_days, count(*) FILTER (strftime(sent_at, '%Y-%m') > year_month) AS after_month_end
FROM (SELECT *, CAST(CAST(sent_at AS DATE) - day AS INTEGER) AS days FROM deliveries WHERE day IS NOT NULL)
GROUP BY source_system
