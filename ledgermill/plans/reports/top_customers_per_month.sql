SELECT year_month, customer_id, total_deposit,
       CAST(rank() OVER (PARTITION BY year_month ORDER BY total_deposit DESC) AS INTEGER) AS deposit_rank,
       total_deposit / nullif(round(sum(total_deposit) OVER (PARTITION BY year_month), 2), 0) AS month_share
FROM (SELECT year_month, customer_id, round(sum(amount), 2) AS total_deposit
      FROM paired
      WHERE transaction_type = 'deposit' AND day IS NOT NULL
      GROUP BY year_month, customer_id)
QUALIFY deposit_rank <= 10
