SELECT customer_id, row_number() OVER (ORDER BY load_number, customer_id) AS customer_key, load_number
FROM (SELECT customer_id, if(min(last_update) < '2024-07-01', 1, 2) AS load_number FROM renters GROUP BY 1)
