-- uses: namesake_pairs
SELECT sk_staff, sk_store, count(*) AS matches, manager_staff_id = sk_staff AS is_manager
FROM namesake_pairs
JOIN stores ON store_id = sk_store
GROUP BY ALL
