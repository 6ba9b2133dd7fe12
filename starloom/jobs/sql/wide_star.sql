-- uses: loaded_fact_rental
SELECT
    sk_customer, sk_date, sk_store, sk_film, sk_staff, count_rentals, year, quarter_name,
    customers.name AS customer_name, clerks.name AS staff_name,
    address, city, state, country, title, rating_code, language
FROM loaded_fact_rental
JOIN loaded_dim_customer AS customers USING (sk_customer)
JOIN loaded_dim_staff AS clerks USING (sk_staff)
JOIN loaded_dim_date USING (sk_date)
JOIN loaded_dim_store USING (sk_store)
JOIN loaded_dim_film USING (sk_film)
