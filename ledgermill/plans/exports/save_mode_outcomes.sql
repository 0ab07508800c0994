WITH ages AS (
    SELECT day >= DATE '2024-01-01' AS is_new, count(*) AS row_count, sum(amount) AS amount_total
    FROM transactions
    WHERE day IS NOT NULL
    GROUP BY is_new
)
SELECT save_mode, save_mode = 'errorifexists' AS refused, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS row_count,
       coalesce(sum(amount_total), 0) AS amount_total
FROM (VALUES ('overwrite', true), ('append', false), ('append', true), ('ignore', false), ('errorifexists', false))
     AS kept(save_mode, is_new)
LEFT JOIN ages USING (is_new)
GROUP BY save_mode
