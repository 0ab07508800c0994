-- DuckDB's levenshtein counts bytes, so a single edit of a code point is spelled out here.
WITH people AS (
    SELECT DISTINCT customer_id, join_day, trim(regexp_replace(lower(customer_name), ' +', ' ', 'g'), ' ') AS name
    FROM customers
)
SELECT least(a.customer_id, b.customer_id) AS first_customer_id,
       greatest(a.customer_id, b.customer_id) AS second_customer_id,
       min(CAST(a.name <> b.name AS INTEGER)) AS name_distance
FROM people a JOIN people b ON a.join_day = b.join_day AND a.customer_id <> b.customer_id
WHERE CASE WHEN a.name = b.name THEN true
           WHEN length(a.name) - length(b.name) IN (0, 1)
           THEN list_bool_or([left(a.name, i) || substr(a.name, i + 2)
                              IN (b.name, left(b.name, i) || substr(b.name, i + 2))
                              FOR i IN range(length(a.name))])
      END
GROUP BY ALL
