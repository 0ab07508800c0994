WITH RECURSIVE holdings AS (
    SELECT DISTINCT account_id, customer_id
    FROM (FROM nulled_accounts UNION ALL BY NAME FROM nulled_extracts)
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM holdings a JOIN holdings b USING (account_id)
),
reachable(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
