-- uses: dim_customer, dim_date, fact_rental
WITH filled AS (
    SELECT 'dim_customer' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_staff' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_staff
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_store' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_store
    UNION ALL BY NAME
    SELECT 'dim_film' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_film
    UNION ALL BY NAME
    SELECT 'fact_rental' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM fact_rental
)
SELECT table_name, column_name, total_rows, total_rows - filled_rows AS null_rows, null_rows = 0 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled_rows)
