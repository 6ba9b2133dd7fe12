SELECT
    *,
    CASE
        WHEN sk_customer IN (SELECT customer_id FROM renters WHERE last_update < '2024-07-01') THEN 'already_stored'
        WHEN count(*) OVER (PARTITION BY sk_customer) > 1 THEN 'repeated_in_batch'
        ELSE 'appended'
    END AS verdict
FROM (
    SELECT DISTINCT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email
    FROM renters
    WHERE last_update >= '2024-07-01'
)
