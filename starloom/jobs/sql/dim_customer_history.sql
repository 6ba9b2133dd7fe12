-- uses: customer_observations
WITH starts AS (
    SELECT *
    FROM customer_observations
    WINDOW in_order AS (PARTITION BY sk_customer ORDER BY last_update)
    QUALIFY row_number() OVER in_order = 1
        OR name IS DISTINCT FROM lag(name) OVER in_order
        OR email IS DISTINCT FROM lag(email) OVER in_order
)
SELECT
    sk_customer,
    (row_number() OVER in_order)::INT AS version,
    name,
    email,
    last_update AS valid_from,
    lead(last_update) OVER in_order AS valid_to,
    lead(last_update) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY sk_customer ORDER BY last_update)
