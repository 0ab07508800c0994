WITH members AS (
    SELECT customer_id, strftime(min(join_day), '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY strftime(min(join_day), '%Y-%m')) AS cohort_size
    FROM customers
    WHERE join_day IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, year_month, cohort_size, count(DISTINCT customer_id) AS active_customers
FROM members JOIN accounts USING (customer_id) JOIN transactions USING (account_id)
WHERE day IS NOT NULL
GROUP BY cohort_month, year_month, cohort_size
