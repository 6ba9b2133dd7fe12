SELECT customer_id AS sk_customer, address_id, address, district AS state, city, country
FROM (
    SELECT customer_id, address_id
    FROM renters
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC, address_id DESC NULLS LAST) = 1
)
LEFT JOIN addresses USING (address_id)
LEFT JOIN cities USING (city_id)
LEFT JOIN countries USING (country_id)
