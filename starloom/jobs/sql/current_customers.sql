-- uses: customer_observations
SELECT * FROM customer_observations QUALIFY last_update = max(last_update) OVER (PARTITION BY sk_customer)
