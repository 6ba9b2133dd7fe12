WITH cells AS (
    SELECT 'rentals' AS table_name, COLUMNS(*)::TEXT FROM rentals
    UNION ALL BY NAME SELECT 'renters' AS table_name, COLUMNS(*)::TEXT FROM renters
    UNION ALL BY NAME SELECT 'staff' AS table_name, COLUMNS(*)::TEXT FROM staff
    UNION ALL BY NAME SELECT 'stores' AS table_name, COLUMNS(*)::TEXT FROM stores
    UNION ALL BY NAME SELECT 'inventory' AS table_name, COLUMNS(*)::TEXT FROM inventory
    UNION ALL BY NAME SELECT 'films' AS table_name, COLUMNS(*)::TEXT FROM films
    UNION ALL BY NAME SELECT 'addresses' AS table_name, COLUMNS(*)::TEXT FROM addresses
    UNION ALL BY NAME SELECT 'cities' AS table_name, COLUMNS(*)::TEXT FROM cities
    UNION ALL BY NAME SELECT 'countries' AS table_name, COLUMNS(*)::TEXT FROM countries
    UNION ALL BY NAME SELECT 'languages' AS table_name, COLUMNS(*)::TEXT FROM languages
),
filled AS (
    SELECT
        table_name, column_name, count(*) AS filled_rows, count(DISTINCT text) AS different,
        max(length(text)) AS longest
    FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(all_rows, 0) AS total_rows,
    coalesce(all_rows, 0) - coalesce(filled_rows, 0) AS null_rows,
    coalesce(different, 0) AS distinct_values,
    if(data_type = 'VARCHAR', longest, NULL)::INT AS max_length
FROM information_schema.columns
LEFT JOIN (SELECT table_name, count(*) AS all_rows FROM cells GROUP BY 1) USING (table_name)
LEFT JOIN filled USING (table_name, column_name)
WHERE table_name IN (
    'rentals', 'renters', 'staff', 'stores', 'inventory', 'films', 'addresses', 'cities', 'countries', 'languages'
)
