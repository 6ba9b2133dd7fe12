SELECT
    customer_id AS sk_customer, rental_date::DATE AS sk_date, store_id AS sk_store, film_id AS sk_film,
    staff_id AS sk_staff, count(rental_id)::INT AS count_rentals
FROM rentals
JOIN inventory USING (inventory_id)
JOIN films USING (film_id)
JOIN stores USING (store_id)
WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL AND staff_id IN (SELECT staff_id FROM staff)
GROUP BY ALL
