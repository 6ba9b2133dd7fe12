SELECT store_id AS sk_store, first_name || ' ' || last_name AS name, address, city, district AS state, country
FROM stores
JOIN staff ON staff_id = manager_staff_id
JOIN addresses USING (address_id)
JOIN cities USING (city_id)
JOIN countries USING (country_id)
