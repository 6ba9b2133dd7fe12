SELECT column_name, key_value, count(*) AS estimated_rows
FROM (UNPIVOT rentals ON staff_id, customer_id, inventory_id INTO NAME column_name VALUE key_value)
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM rentals)
