-- uses: loaded_fact_rental
SELECT column_name, key_value, count(*) AS fact_rows, sum(count_rentals)::BIGINT AS rentals
FROM (
    SELECT 'sk_customer', sk_customer::TEXT, count_rentals
    FROM fact_rental ANTI JOIN loaded_dim_customer USING (sk_customer)
    UNION ALL
    SELECT 'sk_date', sk_date::TEXT, count_rentals FROM fact_rental ANTI JOIN loaded_dim_date USING (sk_date)
    UNION ALL
    SELECT 'sk_store', sk_store::TEXT, count_rentals FROM fact_rental ANTI JOIN loaded_dim_store USING (sk_store)
    UNION ALL
    SELECT 'sk_film', sk_film::TEXT, count_rentals FROM fact_rental ANTI JOIN loaded_dim_film USING (sk_film)
    UNION ALL
    SELECT 'sk_staff', sk_staff::TEXT, count_rentals FROM fact_rental ANTI JOIN loaded_dim_staff USING (sk_staff)
) AS orphans (column_name, key_value, count_rentals)
GROUP BY ALL
