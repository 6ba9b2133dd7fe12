SELECT
    store_id,
    staff_id,
    count(*) AS rentals,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share,
    (rank() OVER (PARTITION BY store_id ORDER BY count(*) DESC))::INT AS position,
    staff_id IS NOT DISTINCT FROM manager_staff_id AS is_manager
FROM rentals
JOIN inventory USING (inventory_id)
JOIN stores USING (store_id)
WHERE rental_id IS NOT NULL AND staff_id IS NOT NULL
GROUP BY store_id, staff_id, manager_staff_id
