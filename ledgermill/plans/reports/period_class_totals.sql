SELECT p.period_id, p.period_kind, p.classifies, count(t.amount) AS number_of_transactions,
       coalesce(sum(t.amount), 0) AS amount_total
FROM (SELECT *, unnest(['low', 'medium', 'high']) AS classifies FROM reporting_periods) p
LEFT JOIN transactions t
       ON t.classifies = p.classifies AND t.day BETWEEN p.start_date AND coalesce(p.end_date, DATE 'infinity')
GROUP BY p.period_id, p.period_kind, p.classifies
