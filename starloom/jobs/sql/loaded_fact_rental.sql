-- uses: fact_rental, loaded_dim_customer, loaded_dim_date, loaded_dim_store, loaded_dim_film, loaded_dim_staff
SELECT *
FROM fact_rental
SEMI JOIN loaded_dim_customer USING (sk_customer)
SEMI JOIN loaded_dim_date USING (sk_date)
SEMI JOIN loaded_dim_store USING (sk_store)
SEMI JOIN loaded_dim_film USING (sk_film)
SEMI JOIN loaded_dim_staff USING (sk_staff)
