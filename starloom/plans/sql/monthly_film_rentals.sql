SELECT film_id, date_trunc('month', rental_date)::DATE AS period_start, title, count(rental_id) AS count_rentals
FROM rentals
JOIN inventory USING (inventory_id)
JOIN films USING (film_id)
WHERE rental_date IS NOT NULL
GROUP BY ALL
