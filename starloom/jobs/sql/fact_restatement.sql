-- uses: copy_films
WITH rosters AS (
    SELECT is_new, staff_id, first_name || ' ' || last_name AS name
    FROM (
        SELECT false AS is_new, * FROM staff WHERE last_update < '2024-07-01'
        UNION ALL
        SELECT true, * FROM staff
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_new, staff_id
        ORDER BY last_update DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST
    )
),
facts AS (
    SELECT
        clerks.is_new, customer_id AS sk_customer, rental_date::DATE AS sk_date, store_id AS sk_store, sk_film,
        clerks.staff_id AS sk_staff, count(rental_id)::INT AS counted
    FROM rentals
    JOIN copy_films USING (inventory_id)
    JOIN rosters AS clerks ON clerks.staff_id = rentals.staff_id
    JOIN rosters AS managers ON managers.is_new = clerks.is_new AND managers.name IS NOT DISTINCT FROM clerks.name
    JOIN stores ON manager_staff_id = managers.staff_id
    JOIN addresses USING (address_id)
    JOIN cities USING (city_id)
    JOIN countries USING (country_id)
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    sk_customer, sk_date, sk_store, sk_film, sk_staff,
    max(counted) FILTER (NOT is_new) AS old_count,
    max(counted) FILTER (is_new) AS new_count,
    CASE WHEN old_count IS NULL THEN 'inserted' WHEN new_count IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM facts
GROUP BY sk_customer, sk_date, sk_store, sk_film, sk_staff
HAVING old_count IS DISTINCT FROM new_count
