-- uses: current_customers
SELECT
    sk_customer,
    name,
    email,
    CASE
        WHEN sk_customer IN (SELECT customer_id FROM renters WHERE last_update < '2024-07-01') THEN 'regular'
        WHEN sk_customer IN (SELECT customer_id FROM rentals WHERE last_update < '2024-07-01') THEN 'completed'
        ELSE 'regular'
    END AS status
FROM current_customers
UNION ALL
SELECT DISTINCT customer_id, 'unknown', 'unknown', 'placeholder'
FROM rentals
ANTI JOIN renters USING (customer_id)
WHERE customer_id IS NOT NULL
