-- uses: copy_films, namesake_pairs
SELECT *
FROM (
    SELECT
        rental_id, rental_date, inventory_id, staff_id, customer_id,
        CASE
            WHEN rental_date IS NULL THEN 'no_date'
            WHEN (inventory_id IN (SELECT inventory_id FROM inventory)) IS NOT TRUE THEN 'no_copy'
            WHEN inventory_id NOT IN (SELECT inventory_id FROM copy_films) THEN 'no_film'
            WHEN (staff_id IN (SELECT staff_id FROM staff)) IS NOT TRUE THEN 'no_staff'
            WHEN staff_id NOT IN (SELECT sk_staff FROM namesake_pairs) THEN 'no_store'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN rental_id IS NULL THEN 'no_rental_id'
        END AS reason
    FROM rentals
)
WHERE reason IS NOT NULL
