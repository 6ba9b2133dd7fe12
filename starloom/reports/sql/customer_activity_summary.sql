WITH lent AS (
    SELECT
        customer_id, rental_date::DATE AS day, film_id, store_id,
        rental_date::DATE - lag(rental_date::DATE) OVER (PARTITION BY customer_id ORDER BY rental_date) AS gap,
        count(store_id) OVER (PARTITION BY customer_id, store_id) AS at_store
    FROM rentals
    LEFT JOIN inventory USING (inventory_id)
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
)
SELECT
    customer_id,
    count(*) AS rentals,
    min(day) AS first_day,
    max(day) AS last_day,
    count(DISTINCT day) AS active_days,
    nullif(max(gap), 0)::INT AS longest_gap_days,
    count(DISTINCT film_id) AS films,
    first(store_id ORDER BY at_store DESC, store_id) AS top_store_id
FROM lent
GROUP BY customer_id
