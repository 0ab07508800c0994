SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS file_format, customer_id, customer_name,
       CAST(day AS TIMESTAMP) AS join_date
FROM nulled_customers LEFT JOIN real_days ON date_text = join_date
