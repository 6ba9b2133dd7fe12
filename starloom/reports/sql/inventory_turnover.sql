SELECT
    store_id,
    film_id,
    count(DISTINCT inventory.inventory_id) AS copies,
    count(*) FILTER (lent.inventory_id IS NULL) AS idle_copies,
    count(lent.inventory_id) AS rentals,
    count(lent.inventory_id) / count(DISTINCT inventory.inventory_id) AS rentals_per_copy,
    max(rental_date) AS last_rented
FROM inventory
LEFT JOIN rentals AS lent ON lent.inventory_id = inventory.inventory_id
WHERE store_id IS NOT NULL AND film_id IS NOT NULL
GROUP BY store_id, film_id
