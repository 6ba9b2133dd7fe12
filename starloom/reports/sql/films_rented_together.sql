WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, staff_id, rental_date) AS checkout, film_id
    FROM rentals
    JOIN inventory USING (inventory_id)
    WHERE customer_id IS NOT NULL AND staff_id IS NOT NULL AND rental_date IS NOT NULL AND film_id IS NOT NULL
),
supported AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS support FROM held)
SELECT
    one.film_id,
    other.film_id AS other_film_id,
    count(*) AS checkouts,
    count(*)::DOUBLE * (SELECT max(checkout) FROM held) / (one.support * other.support) AS lift
FROM supported AS one
JOIN supported AS other ON other.checkout = one.checkout AND other.film_id > one.film_id
GROUP BY one.film_id, other.film_id, one.support, other.support
HAVING count(*) > 1
