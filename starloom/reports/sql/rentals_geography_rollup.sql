-- uses: fact_rental
SELECT
    CASE grouping(country, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
    END AS level,
    country, state, city, sum(count_rentals)::BIGINT AS rentals,
    count(DISTINCT sk_store) AS stores, count(DISTINCT sk_customer) AS customers
FROM fact_rental
JOIN (SELECT DISTINCT sk_store, country, state, city FROM dim_store) USING (sk_store)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
