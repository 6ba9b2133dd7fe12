-- uses: rental_matches
SELECT
    sk_customer, sk_date, sk_store, sk_film, sk_staff, count(rental_id)::INT AS count_rentals,
    year(sk_date)::INT AS year, month(sk_date)::INT AS month
FROM rental_matches
WHERE last_update < '2024-07-01' OR sk_date BETWEEN '2024-05-01' AND '2024-07-31'
GROUP BY ALL
