-- uses: current_customers
SELECT
    merged.*,
    CASE
        WHEN earlier.sk_customer IS NULL THEN 'inserted'
        WHEN earlier.name IS DISTINCT FROM merged.name OR earlier.email IS DISTINCT FROM merged.email THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM current_customers AS merged
LEFT JOIN (
    SELECT *
    FROM customer_observations
    WHERE last_update < '2024-07-01'
    QUALIFY last_update = max(last_update) OVER (PARTITION BY sk_customer)
) AS earlier ON earlier.sk_customer = merged.sk_customer
