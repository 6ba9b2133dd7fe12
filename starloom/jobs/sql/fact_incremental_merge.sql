-- uses: rental_matches
SELECT
    sk_customer, sk_date, sk_store, sk_film, sk_staff,
    count(rental_id)::INT AS count_rentals,
    CASE
        WHEN min(last_update) >= '2024-07-01' THEN 'inserted'
        WHEN count(rental_id) FILTER (last_update >= '2024-07-01') > 0 THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM rental_matches
GROUP BY ALL
