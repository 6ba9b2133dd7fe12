SELECT
    country_id, year, quarter,
    (row_number() OVER (PARTITION BY country_id, year, quarter ORDER BY rentals DESC, film_id))::INT AS position,
    country, film_id, title, rentals
FROM (
    SELECT
        country_id, year(rental_date)::INT AS year, quarter(rental_date)::INT AS quarter, country, film_id, title,
        count(*) AS rentals
    FROM rentals
    JOIN inventory USING (inventory_id)
    JOIN films USING (film_id)
    JOIN stores USING (store_id)
    JOIN addresses USING (address_id)
    JOIN cities USING (city_id)
    JOIN countries USING (country_id)
    WHERE rental_id IS NOT NULL AND rental_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
