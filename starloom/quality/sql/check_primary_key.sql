-- uses: dim_customer, dim_staff, dim_store, dim_film
SELECT *
FROM (
    SELECT 'dim_customer', sk_customer, count(*), count(DISTINCT built) FROM dim_customer AS built GROUP BY 2
    UNION ALL
    SELECT 'dim_staff', sk_staff, count(*), count(DISTINCT built) FROM dim_staff AS built GROUP BY 2
    UNION ALL
    SELECT 'dim_store', sk_store, count(*), count(DISTINCT built) FROM dim_store AS built GROUP BY 2
    UNION ALL
    SELECT 'dim_film', sk_film, count(*), count(DISTINCT built) FROM dim_film AS built GROUP BY 2
) AS held (table_name, key_value, row_count, distinct_rows)
WHERE row_count > 1
