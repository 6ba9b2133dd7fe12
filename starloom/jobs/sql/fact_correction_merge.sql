-- uses: copy_films, namesake_pairs
WITH latest AS (
    SELECT *
    FROM rentals
    WHERE rental_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rental_id
        ORDER BY last_update DESC, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
            staff_id DESC NULLS LAST, customer_id DESC NULLS LAST
    )
)
SELECT
    customer_id AS sk_customer, rental_date::DATE AS sk_date, sk_store, sk_film, sk_staff,
    count(*)::INT AS count_rentals
FROM latest
JOIN copy_films USING (inventory_id)
JOIN namesake_pairs ON sk_staff = staff_id
WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
GROUP BY ALL
