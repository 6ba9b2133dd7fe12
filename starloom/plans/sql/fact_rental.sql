-- uses: rental_matches
SELECT sk_customer, sk_date, sk_store, sk_film, sk_staff, count(rental_id)::INT AS count_rentals
FROM rental_matches
GROUP BY ALL
