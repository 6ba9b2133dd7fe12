SELECT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email, last_update
FROM renters
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, last_update ORDER BY name DESC NULLS LAST, email DESC NULLS LAST
)
