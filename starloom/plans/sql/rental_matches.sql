-- uses: copy_films, namesake_pairs
SELECT customer_id AS sk_customer, rental_date::DATE AS sk_date, sk_store, sk_film, sk_staff, rental_id, last_update
FROM rentals
JOIN copy_films USING (inventory_id)
JOIN namesake_pairs ON sk_staff = staff_id
WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
