SELECT
    coalesce(customers.customer_id, -1) AS sk_customer,
    coalesce(strftime(rental_date, '%Y%m%d')::INT, -1) AS date_key,
    coalesce(stores.store_id, -1) AS sk_store,
    coalesce(films.film_id, -1) AS sk_film,
    coalesce(clerks.staff_id, -1) AS sk_staff,
    count(*)::INT AS count_rentals
FROM rentals
LEFT JOIN (SELECT DISTINCT customer_id FROM renters) AS customers ON customers.customer_id = rentals.customer_id
LEFT JOIN (SELECT DISTINCT staff_id FROM staff) AS clerks ON clerks.staff_id = rentals.staff_id
LEFT JOIN inventory ON inventory.inventory_id = rentals.inventory_id
LEFT JOIN films ON films.film_id = inventory.film_id
LEFT JOIN stores ON stores.store_id = inventory.store_id
GROUP BY ALL
