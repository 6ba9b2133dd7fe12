-- uses: customer_observations
SELECT rental_id, rental_date, customer_id, name, email, records.last_update AS record_time
FROM rentals
ASOF LEFT JOIN customer_observations AS records ON sk_customer = customer_id AND rental_date >= records.last_update
