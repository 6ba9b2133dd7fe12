-- uses: dim_customer, dim_staff, dim_store, dim_film
WITH texts AS (
    SELECT 'dim_customer' AS table_name, sk_customer AS key_value, name, email FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_staff' AS table_name, sk_staff AS key_value, name, email FROM dim_staff
    UNION ALL BY NAME
    SELECT 'dim_store' AS table_name, sk_store AS key_value, name, address, city, state, country FROM dim_store
    UNION ALL BY NAME
    SELECT 'dim_film' AS table_name, sk_film AS key_value, rating_code, language, title FROM dim_film
)
SELECT
    table_name, column_name, key_value,
    if(column_name = 'title', 255, 100) AS max_length,
    length(rtrim(text, ' '))::INT AS actual_length
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name, key_value)) INTO NAME column_name VALUE text)
WHERE actual_length > max_length
