SELECT DISTINCT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email
FROM renters
